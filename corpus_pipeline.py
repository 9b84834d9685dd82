"""Turns raw documents into packed training sequences.

``run(spark, tables_dir)`` applies the stages in order. Each takes the documents that
the one before it kept, written as Parquet and read again. The first stage drops documents with a
null text or without a letter, since they have no language. A text that line dedup empties stays
as an empty document and becomes a sequence that holds the end token alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import credentials, language, linededup, packing, simhash
from reviewlens.llm.queries import tokenizer_file
from reviewlens.llm.tables import read_table
from reviewlens.session import stored


def with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents in the struct ``row``, with the new ``text`` and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return changed.select(*(new.get(name, F.col("row").getField(name)).alias(name) for name in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; the others go."""
    found = language.identify_language(docs, language.train_dictionaries(docs))
    return found.where("accepted").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the runs of lines that an earlier one holds."""
    return with_text(linededup.remove_repeated_lines(docs), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return simhash.keep_first(docs, shingle=3, most_bits=3)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = stored(credentials.scan_secrets(docs, path_col="source"), "secrets")
    return with_text(credentials.redact_secrets(docs, found), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json", None).decode())


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``, stored in one folder for each length so that a batch reads a single one."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"), ("length",) if stage is pack else ())
    return docs
