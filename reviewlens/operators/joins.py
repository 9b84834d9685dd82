"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a business that
draws a third of the reviews would make one task do a third of the work.
``skew_join`` finds the hot keys first, with one aggregation over the join
key, and spreads their fact rows over ``buckets`` salt values. Only the
dimension rows of hot keys are copied, once per bucket; every other key joins
as usual. The hot-key list holds keys with at least ``min_share`` of the rows,
so it has at most 1 / min_share entries and is safe to broadcast whatever the
size of the data. Each hot key gets salt buckets in proportion to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"


def hot_keys(fact: DataFrame, key: str, min_share: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL-key rows of ``fact``.

    The result has at most 1 / min_share rows.
    """
    counts = (fact.select(key).where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("_n") >= F.col("_total") * F.lit(min_share))
            .select(key, "_n"))


def skew_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
              buckets: int = 32, min_share: float = 0.001,
              hot: DataFrame | None = None, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` with hot keys salted.

    ``how`` is 'inner' or 'left' (fact rows kept). A hot key with n fact rows
    is spread over ceil(n / rows_per_bucket) salt buckets, so even a key
    holding a third of the data splits into tasks of bounded size; a hot list
    without counts uses ``buckets``. Rows without a key match nothing and are
    spread over all tasks. The salt of a fact row is a hash of its columns,
    so a retried task salts it the same way.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join supports inner and left joins, not {how!r}")
    hot = hot if hot is not None else hot_keys(fact, key, min_share)
    if "_n" in hot.columns:
        per_key = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
    else:
        per_key = F.lit(buckets)
    flags = F.broadcast(hot.select(key, per_key.cast("int").alias(BUCKETS)).dropDuplicates([key]))
    salted_fact = (fact.join(flags, key, "left")
                   .withColumn(SALT, F.when(F.col(BUCKETS).isNotNull(),
                                            F.pmod(F.xxhash64(*fact.columns), F.col(BUCKETS)))
                               .when(F.col(key).isNull(), F.pmod(F.xxhash64(*fact.columns), F.lit(1 << 30)))
                               .otherwise(F.lit(0)).cast("int"))
                   .drop(BUCKETS))
    salted_dim = (dim.join(flags, key, "left")
                  .withColumn(SALT, F.explode(F.when(F.col(BUCKETS).isNotNull(),
                                                     F.sequence(F.lit(0), F.col(BUCKETS) - 1))
                                              .otherwise(F.array(F.lit(0)))))
                  .drop(BUCKETS))
    return salted_fact.join(salted_dim, [key, SALT], how).drop(SALT)
