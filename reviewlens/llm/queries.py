"""The corpus operators applied to a folder of tables.

Each query takes the session and the folder with ``documents.parquet``, ``labels.parquet``
and ``embeddings.parquet``. Those that tokenize also take the folder of tokenizer files,
by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, collocations, credentials, language, licenses, linededup, mixing, packing, simhash, topk, toxicity
from reviewlens.llm.tables import id_remainder, read_table
from reviewlens.operators.positions import with_position

#: How the vocabulary's authors split text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut into training sequences, with a checksum of each one's ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    found = linededup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "text", "removed_lines")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels").where(id_remainder("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "sentences")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, most_bits=3)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = language.train_dictionaries(docs.where(id_remainder("doc_id", 4) != 2))
    return language.identify_language(docs, dictionaries, keep=["doc_id"]).select(
        "row.doc_id", (id_remainder("row.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string that looks like a secret, with the probability that it is one."""
    return credentials.scan_secrets(read_table(spark, tables_dir, "documents"), path_col="source").withColumnRenamed("id", "doc_id").drop("hash")


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir), SPLIT_PATTERN)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, scored in whole numbers."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    fine = vectors.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = fine.withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x)))
    return topk.exact_top_k(whole, whole.where(F.col("vec_id") % 50 == 0), 5)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3, 1, 2, 3, ... by name and holds half as much again as all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).alias("size"))
    sources = with_position(docs.select("source").distinct(), "source").select("source", F.get(F.array(*map(F.lit, (3, 1, 2))), (F.col("position") - 1) % 3).alias("weight"))
    plan = mixing.plan_mix(docs, sources, share=1.5)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often for their frequency."""
    return collocations.best_phrases(read_table(spark, tables_dir, "documents"))
