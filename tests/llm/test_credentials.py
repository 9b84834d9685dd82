"""Secrets among harmless strings. All credentials here are random and made up for the test."""

import random

from pyspark.sql import functions as F

from reviewlens.llm import credentials
from tests.llm.samples import ODD, documents, prose


def string(rng, letters, n):
    return "".join(rng.choices(letters, k=n))


def made_up(seed):
    """A text and the secret in it, if any."""
    rng = random.Random(seed)
    kinds = [("password=", string(rng, "0123456789abcdef", 20)), ("", "AKIA" + string(rng, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16)),
             ("order ", string(rng, "0123456789", 16)), ("see file ", "report-summary-final-2020"), ('token = "', string(rng, "abcdefghijkXYZ0123456789", 30) + "1")]
    before, value = kinds[seed % 5]
    return f"{prose(seed, 20)} {before}{value} {prose(seed + 1, 20)}", value if seed % 5 in (0, 1, 4) else None


def test_finds_secrets_and_hides_them(spark):
    cases = [made_up(k) for k in range(200)]
    docs = documents(spark, [text for text, _ in cases] + ODD).withColumn("place", F.lit(1))
    found = credentials.scan_secrets(docs, path_col="source")
    hits = {(row.id, row.value) for row in found.where("is_secret").collect()}
    expected = {(k, value) for k, (_, value) in enumerate(cases) if value}
    assert len(hits & expected) >= 0.97 * len(expected) and len(hits - expected) <= 3
    hidden = {row.doc_id: row.text for row in credentials.redact_secrets(docs, found).select("row.doc_id", "text").collect()}
    for k, (text, _) in enumerate(cases):
        own = [value for i, value in hits if i == k]
        assert hidden[k] == (text.replace(own[0], "[secret]") if own else text)
    assert [hidden[len(cases) + k] for k in range(len(ODD))] == ODD


def test_forest_learns_from_reviewed_findings(spark):
    """Reviewers found that values beside the word "ticket" are harmless, whatever they look like."""
    rng = random.Random(5)
    row = lambda label: (string(rng, "0123456789abcdef", 24), "commit sha1 " if label == 0 else "secret: ", " end", "", float(label))
    labelled = spark.createDataFrame([row(k % 2) for k in range(200)], "value string, before string, after string, path string, label double")
    texts = [f"the {'commit sha1 ' if k % 2 == 0 else 'secret: '}{string(rng, '0123456789abcdef', 24)} end" for k in range(40)]
    found = credentials.scan_secrets(documents(spark, texts), labelled=labelled).collect()
    assert {row.id: row.is_secret for row in found} == {k: k % 2 == 1 for k in range(40)}


def test_neighbours_repeats_and_empty_table(spark):
    text = "12345678901234567890 98765432109876543210\x01 12345678901234567890"
    found = credentials.candidates(documents(spark, [(1, text), (1, text), (None, text)])).orderBy("id", "place").collect()
    assert [(row.id, row.place, row.value[:3]) for row in found] == [(i, place, v) for i in (None, 1) for place, v in ((1, "123"), (3, "987"), (5, "123"))]
    assert credentials.scan_secrets(documents(spark, [])).count() == 0


def test_copies_of_a_secret_make_no_words(spark):
    """The key is random and made up for the test."""
    key = "wqkzrtvbnmpl/XhgfdsqwrtpLkj+zxcvbnmQwrt7"
    texts = [f"{prose(k, 20)} harbour {key} end" for k in range(8)] + ["the same lighthouse text"] * 8
    words = {row.word for row in credentials.dictionary(documents(spark, texts)).collect()}
    assert "harbour" in words and not words & {"wqkzrtvbnmpl", "xhgfdsqwrtplkj", "zxcvbnmqwrt", "lighthouse"}


def test_finds_assigned_passwords_of_any_form(spark):
    """The passwords are made up for the test."""
    forms = ['password="hunter2!"', "db_password = s3cr#t", "pwd: 'p@$$w=rd'", 'secret_key="correcthorse"', "MY_LONG_PASSWORD_2024=ab!9"]
    values = ["hunter2!", "s3cr#t", "p@$$w=rd", "correcthorse", "ab!9"]
    texts = [made_up(k)[0] for k in range(100)] + [f"{prose(k, 20)} {form}, {prose(k + 9, 9)}" for k, form in enumerate(forms)]
    docs = documents(spark, texts)
    found = credentials.scan_secrets(docs)
    assert {(row.id - 100, row.value) for row in found.where("is_secret and id >= 100").collect()} == set(enumerate(values))
    hidden = {row.doc_id: row.text for row in credentials.redact_secrets(docs, found).select("row.doc_id", "text").collect()}
    assert [hidden[100 + k] for k in range(len(forms))] == [texts[100 + k].replace(value, "[secret]") for k, value in enumerate(values)]
