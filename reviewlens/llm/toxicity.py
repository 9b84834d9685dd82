"""Toxicity by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a probability from the
words it holds, and the document's is their noisy-or: it is clean only if every
sentence is. Only documents carry labels, yet training finds which sentences
account for them, so the model also points at the offending ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import class_sample

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each of its distinct words."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias

    def sentences(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Start and end of each sentence, and its log-odds."""
        known, spans, odds = self.weights.keys(), [], []
        for found in SENTENCE.finditer(text):
            words = known & set(WORD.findall(found[0].lower()))
            spans.append(found.span())
            odds.append(self.bias + sum(map(self.weights.__getitem__, sorted(words))))
        return spans, np.array(odds, float)


def train(texts: list[str], toxic: np.ndarray, weight: np.ndarray, *, steps: int = 200, rate: float = 0.1,
          decay: float = 1e-5, least_documents: int = 3) -> SentenceModel:
    """Fit word weights to document labels by gradient steps (Adam) on the noisy-or likelihood.

    ``weight`` is how many documents each one stands for.
    """
    bags = [[set(WORD.findall(s.lower())) for s in SENTENCE.findall(text)] for text in texts]
    seen = Counter(word for bag in bags for word in set().union(*bag))
    vocabulary = {word: k for k, word in enumerate(sorted(w for w, n in seen.items() if n >= least_documents))}
    rows = [sorted(vocabulary[w] for w in s if w in vocabulary) for bag in bags for s in bag]
    word = np.fromiter((k for row in rows for k in row), np.int64)
    sentence = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    document = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    share = weight / weight.sum()
    expected = max((share * toxic).sum(), 1e-3) / max(len(rows) / max(len(bags), 1), 1.0)
    theta = np.zeros(len(vocabulary) + 1)
    theta[-1] = np.log(expected)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = theta[-1] + np.bincount(sentence, theta[word], len(rows))
        clean = np.bincount(document, np.logaddexp(0, odds), len(bags))  # minus log of P(every sentence is clean)
        pull = np.where(toxic == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0) * share
        slope = pull[document] / (1 + np.exp(-np.clip(odds, -500, 500)))
        gradient = np.append(np.bincount(word, slope[sentence], len(vocabulary)), slope.sum()) + decay * np.append(theta[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel({w: float(theta[k]) for w, k in vocabulary.items()}, float(theta[-1]))


def train_on_labels(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_class: int = 4000) -> SentenceModel:
    """Train on a bounded sample of the labelled documents.

    ``labels`` has the ids and a label of 0 or 1; rows with nulls are left out. The
    sample holds at most ``per_class`` whole documents of each label. It is weighted back to the shares of the labels. Without any
    labelled document the model gives every text a probability near 0.
    """
    rows = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("hash"))
    total = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    chosen = (rows.join(F.broadcast(class_sample(rows, "label", "hash", per_class).withColumnRenamed("class", "label")), ["label", "hash"])
              .select("id", "label").dropDuplicates(["id"]))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .where(F.col("text").isNotNull())
              .join(F.broadcast(chosen), "id").select("label", "text").toArrow())
    toxic = np.array(sample.column("label").to_pylist(), int)
    held = np.bincount(toxic, minlength=2)
    weight = np.array([total.get(k, 0) / max(held[k], 1) for k in (0, 1)])[toxic]
    return train(sample.column("text").to_pylist(), toxic, weight) if len(toxic) else SentenceModel({}, -20.0)


def score_toxicity(docs: DataFrame, model: SentenceModel, *, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """Probability that each document is toxic, and the sentences that make it so.

    Returns one row for each row of ``docs``: the id column, ``score``, ``predicted`` (1
    from ``threshold`` on) and ``sentences``: start, end (in characters) and
    probability of each sentence at or above ``threshold``. A null or empty text
    has no sentences and scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SentenceModel(*shared.value)
        least = np.log(threshold / (1 - threshold))
        for batch in batches:
            scores, offending = [], []
            for text in batch.column(1).to_pylist():
                spans, odds = own.sentences(text or "")
                scores.append(float(-np.expm1(-np.logaddexp(0, odds).sum())))
                offending.append([{"start": spans[k][0], "end": spans[k][1], "score": float(1 / (1 + np.exp(-odds[k])))}
                                  for k in np.flatnonzero(odds >= least)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array(offending, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                names=["id", "score", "sentences"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"id {kind}, score double, sentences array<struct<start: int, end: int, score: double>>")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "sentences"))
