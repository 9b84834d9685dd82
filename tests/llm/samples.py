"""Small document tables, invented for the tests, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list, first: int = 0, **columns: object) -> DataFrame:
    """One row for each text, or (id, text) pair."""
    pairs = [row if isinstance(row, tuple) else (k, row) for k, row in enumerate(texts, first)]
    return spark.createDataFrame([(i, text, columns.get("lang"), "somewhere", len(text or "")) for i, text in pairs], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 2000) -> str:
    """Words of random syllables in sentences and lines."""
    rng = random.Random(seed)
    parts = ["ka", "lo", "mi", "ten", "sur", "ban", "ope", "ri", "dul", "esh"]
    name = lambda k: "".join(parts[int(c)] for c in str(k))
    return " ".join(name(rng.randrange(vocabulary)) + rng.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(words))


ODD = [None, "", " ", "\n\n", "a", "Ünï cödé 文字 😀 é", "x" * 5000, "tab\tand\r\nreturn  two  blanks \n end ", "\x00\x01 control", "it's 12,345.67 — don't!?"]
