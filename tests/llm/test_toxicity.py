"""Toxic documents and their sentences, learned from document labels alone. All texts are made up."""

import random

from pyspark.sql import functions as F

from reviewlens.llm import toxicity
from tests.llm.samples import ODD, documents, prose

RUDE = ["grobble", "snarfing", "blegh"]


def text(seed):
    """Prose; every third has a sentence with a rude word."""
    sentences = prose(seed, 80, 300).replace("\n", "").split(".")
    if seed % 3 == 0:
        sentences[random.Random(seed).randrange(len(sentences))] += f" {RUDE[seed // 3 % 3].upper()} indeed"
    return ".".join(sentences)


def test_held_out_documents_and_sentences(spark):
    docs = documents(spark, [text(k) for k in range(600)])
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train_on_labels(docs, labels.union(spark.createDataFrame([(None, 1), (5, None)], labels.schema)), per_class=150)
    found = toxicity.score_toxicity(docs.withColumn("score", F.lit("clash")), model).where("doc_id >= 400").collect()
    assert sum(row.predicted == (row.doc_id % 3 == 0) for row in found) >= 195
    for row in found:
        if row.predicted and row.doc_id % 3 == 0:
            worst = max(row.sentences, key=lambda s: s.score, default=None)
            assert worst is None or any(word.upper() in text(row.doc_id)[worst.start:worst.end] for word in RUDE)


def test_odd_texts_without_labels(spark):
    docs = documents(spark, [*ODD, ODD[5]])
    model = toxicity.train_on_labels(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == len(ODD) + 1 and all(0 <= row.score < 0.01 and row.predicted == 0 and row.sentences == [] for row in found)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
