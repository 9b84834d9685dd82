"""Removed lines against a search of all earlier runs."""

import random

from pyspark.sql import functions as F

from reviewlens.llm import linededup
from tests.llm.samples import ODD, documents, prose


def plain(texts, least):
    """Lines in any run of ``least`` characters or more that stood before, in an earlier document or earlier in this one without overlap."""
    filled = [[(i, line.strip(" ")) for i, line in enumerate((text or "").split("\n")) if line.strip(" ")] for text in texts]
    cut = [set() for _ in texts]
    first = {}
    for d, lines in enumerate(filled):
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(line for _, line in lines[a:b + 1])
                if sum(map(len, run)) >= least:
                    where = first.setdefault(run, (d, b))
                    if where[0] < d or where[0] == d and a > where[1]:
                        cut[d].update(i for i, _ in lines[a:b + 1])
    return ["\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if text is not None else None for text, gone in zip(texts, cut, strict=True)]


def test_equals_comparing_all_runs(spark):
    rng = random.Random(4)
    lines = [prose(k, n).replace("\n", " ") for k, n in enumerate([1, 1, 1, 2, 2, 3, 5, 8, 20, 30])] + ["", " "]
    texts = [*ODD, *("\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(80)), "same\n" * 40]
    docs = documents(spark, texts).withColumn("places", F.lit(0)).withColumn("hash", F.lit("clash"))
    rows = linededup.remove_repeated_lines(docs, min_chars=25).select("row.doc_id", "row.hash", "text").collect()
    assert {row.doc_id: row.text for row in rows} == dict(enumerate(plain(texts, 25)))
    assert len(rows) == len(texts)


def test_long_text_repeated_rows_and_empty_table(spark):
    long = "\n".join(f"line {k} of a long text, long enough to fill a window alone and more" for k in range(20_000))
    docs = documents(spark, [(1, long), (1, long), (2, long), (None, "x"), (None, "x")])
    rows = linededup.remove_repeated_lines(docs).select("row.doc_id", F.length("text").alias("n"), "removed_lines").collect()
    assert sorted((row.doc_id or 0, row.n, row.removed_lines) for row in rows) == [(0, 1, 0), (0, 1, 0), (1, len(long), 0), (1, len(long), 0), (2, 0, 20_000)]
    assert linededup.remove_repeated_lines(documents(spark, [])).count() == 0


def test_cuts_passages_inside_longer_lines(spark):
    passage = "The ferry leaves the old harbour at nine. It returns when the tide allows it!"
    texts = [f"Some opening words. {passage} More of the first text.", f"Another start? {passage} Another end.\nlast line", f"{passage}\n\nOnly here.", f"Short. {passage[:41]} Short."]
    rows = linededup.remove_repeated_lines(documents(spark, texts)).select("row.doc_id", "text", "removed_lines").collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in rows} == {
        0: (texts[0], 0), 1: ("Another start? Another end.\nlast line", 1), 2: ("\nOnly here.", 1), 3: (texts[3], 0)}


def test_sentences_inside_lines_equal_comparing_all_runs(spark):
    """Each sentence on a line of its own is cut in the same places as within longer lines."""
    rng = random.Random(9)
    pool = [f"{prose(k, n).translate(str.maketrans('', '', '.,' + chr(10))).strip()}." for k, n in enumerate([1, 1, 2, 2, 3, 4, 6, 9, 15])]
    docs = [[rng.choices(pool, k=rng.randrange(1, 6)) for _ in range(rng.randrange(1, 4))] for _ in range(120)]
    found = linededup.remove_repeated_lines(documents(spark, ["\n".join(" ".join(line) for line in lines) for lines in docs]), min_chars=30)
    apart = plain(["\n".join(sentence for line in lines for sentence in line) for lines in docs], 30)
    for row in found.select("row.doc_id", "text").collect():
        assert row.text.split() == apart[row.doc_id].split()
