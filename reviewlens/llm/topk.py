"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are stored in blocks of a range of ids, each with the largest and smallest
value of every dimension. These bound the scores in a block from above. A query takes
the blocks in the order of their bounds, scores the vectors of one block after the
other, and stops when the next bound lies below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import stored

#: Vectors in a block, blocks searched by one task, and queries searched together.
BLOCK, SLICE, QUERIES = 1024, 16, 1024
#: Whole numbers up to here are exact as doubles.
EXACT = 1 << 53


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """(block, ids, matrix): vectors in the order of their ids, ``size`` to a block, as bytes of 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"ids": pa.array([ids.tobytes()], pa.binary()),
                                                  "matrix": pa.array([part.column(1).flatten().to_numpy().astype(np.int64).tobytes()], pa.binary())})

    return vectors.mapInArrow(run, "ids binary, matrix binary").withColumn("block", F.monotonically_increasing_id())


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles multiply faster where they are exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1)
    return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64) if most < EXACT else queries @ vectors.T


def search(ids: np.ndarray, queries: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the best ``k`` vectors of ``parts`` for each query, and how many pairs of query and block were scored.

    A vector with the query's own id is left out. Missing places have id -1.
    """
    high, low = (np.array([f(vectors, axis=0) for _, vectors in parts]) for f in (np.max, np.min))
    bounds = scores(np.maximum(queries, 0), high) + scores(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    least = np.iinfo(np.int64).min
    best_ids, best = np.full((len(ids), k), -1, np.int64), np.full((len(ids), k), least, np.int64)
    filled, scored = np.zeros(len(ids), int), 0
    for turn in range(len(parts)):
        rows = np.arange(len(ids))
        open_ = (filled < k) | (bounds[rows, order[:, turn]] >= best[:, -1])
        if not open_.any():
            break
        for block in np.unique(order[open_, turn]):
            some = np.flatnonzero(open_ & (order[:, turn] == block))
            own, vectors = parts[block]
            found = scores(queries[some], vectors)
            scored += len(some)
            for row, values in zip(some, found, strict=True):
                near = np.flatnonzero((values >= best[row, -1]) & (own != ids[row]))
                if len(near) > 8 * k:  # only those from the k-th best on
                    near = near[values[near] >= np.partition(values[near], -k)[-k]]
                names = np.concatenate([best_ids[row, :filled[row]], own[near]])
                reached = np.concatenate([best[row, :filled[row]], values[near]])
                top = np.lexsort((names, -reached))[:k]
                filled[row] = len(top)
                best_ids[row, :len(top)], best[row, :len(top)] = names[top], reached[top]
    return np.where(np.arange(k) < filled[:, None], best_ids, -1), best, scored


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, *, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, among all of ``vectors`` but its own.

    Ids are non-negative whole numbers, vectors arrays of whole numbers (of any numeric type) of one
    length. Rows with a null id, and vectors that are null or hold a null or a non-finite value, take no
    part; so does a repeated id with an equal vector. Returns ``query_id``, ``rank`` from 1, the id column and
    ``score``. Ties go to the smaller id. With fewer than k other vectors all are returned.
    """

    def whole(rows: DataFrame) -> DataFrame:
        fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fine)
                .select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).distinct())

    index = stored(blocks(whole(vectors).repartitionByRange("id").sortWithinPartitions("id"), BLOCK), "vector-blocks")
    asking = stored(whole(queries), "queries")
    packs = max(1, -(-asking.count() // QUERIES))
    groups = stored(blocks(asking.repartition(packs), QUERIES), "query-blocks")
    slices = max(1, -(-index.count() // SLICE))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")
    # Every group of queries meets every slice of the blocks once.
    asked = groups.select("ids", "matrix", part(packs).alias("pack"), every(slices).alias("slice"))
    held = index.select("ids", "matrix", part(slices).alias("slice"), every(packs).alias("pack"))

    def read(row: object) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row.ids, np.int64)
        return ids, np.frombuffer(row.matrix, np.int64).reshape(len(ids), -1)

    def best(asking: pd.DataFrame, holding: pd.DataFrame) -> pd.DataFrame:
        parts, rows = [read(row) for row in holding.itertuples()], []
        for row in asking.itertuples() if parts else ():
            ids, matrix = read(row)
            names, reached, _ = search(ids, matrix, parts, k)
            at, place = np.nonzero(names >= 0)
            rows.append(pd.DataFrame({"query_id": ids[at], "id": names[at, place], "score": reached[at, place]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    found = asked.groupBy("pack", "slice").cogroup(held.groupBy("pack", "slice")).applyInPandas(best, "query_id bigint, id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
