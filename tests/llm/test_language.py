"""Languages told apart on texts that training did not see."""

import random

from pyspark.sql import functions as F

from reviewlens.llm import language
from tests.llm.samples import documents

#: Syllables of two invented languages.
SOUNDS = {"aa": ["the", "ing", "ou", "sh", "er", "and"], "bb": ["que", "ment", "eau", "oi", "re", "les"]}


def text(lang, seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(words)).capitalize()


def test_held_out_accuracy_and_odd_texts(spark):
    train = documents(spark, [text("aa", k, 60) for k in range(60)], lang="aa").union(documents(spark, [text("bb", k, 60) for k in range(60)], lang="bb"))
    train = train.union(documents(spark, [None, text("aa", 1, 9)]))
    dictionaries = language.train_dictionaries(train)
    assert sorted(dictionaries) == ["aa", "bb"]
    held = [(k, text(lang, 1000 + k, 4 + k)) for k, lang in enumerate(["aa", "bb"] * 50)]
    odd = [(900, None), (901, ""), (902, "12 + 34! ½ ²"), (903, text("bb", 7, 20_000)), (903, text("bb", 7, 20_000))]
    found = language.identify_language(documents(spark, held + odd).withColumn("score", F.lit("clash")), dictionaries).select("row.doc_id", "lang_pred", "score", "accepted").collect()
    assert len(found) == 105
    right = sum(row.lang_pred == ["aa", "bb"][row.doc_id % 2] for row in found if row.doc_id < 900)
    assert right >= 97
    assert [(row.lang_pred, row.score, row.accepted) for row in found if row.doc_id in (900, 901, 902)] == [("und", 0.0, False)] * 3
    assert [(row.lang_pred, row.accepted) for row in found if row.doc_id == 903] == [("bb", True)] * 2
    assert all(0 <= row.score <= 1 for row in found)


def test_nothing_learned_and_empty_table(spark):
    assert language.train_dictionaries(documents(spark, ["no label"])) == {}
    assert language.identify_language(documents(spark, ["some text"]), {}, keep=["doc_id"]).first().lang_pred == "und"
    assert language.identify_language(documents(spark, []), {"aa": b"x"}).count() == 0
