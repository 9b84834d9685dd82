"""Exact global positions in a sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the sort, each partition is numbered
locally, and a partition's offset is the row count of the partitions before
it: a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def with_position(df: DataFrame, order_by, name: str = "position") -> DataFrame:
    """``df`` with the 1-based position of each row in ascending ``order_by`` order.

    The sorted, tagged rows are checkpointed (to ``spark.checkpoint.dir``) so
    the per-partition counts and the final numbering read the same rows even
    if a stage is recomputed.
    """
    tagged = _sorted_parts(df, order_by)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    return (tagged.join(F.broadcast(_offsets(counts)), "_pid")
            .withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_n", "_offset"))


def with_running_total(df: DataFrame, order_by, amount: str, name: str = "total") -> DataFrame:
    """``df`` with the sum of ``amount`` over each row and all before it in ascending ``order_by`` order."""
    tagged = _sorted_parts(df, order_by)
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    totals = tagged.groupBy("_pid").agg(F.sum(amount).alias("_n"))
    return (tagged.withColumn(name, F.sum(amount).over(within))
            .join(F.broadcast(_offsets(totals)), "_pid")
            .withColumn(name, F.col("_offset") + F.col(name))
            .drop("_pid", "_mid", "_n", "_offset"))


def _sorted_parts(df: DataFrame, order_by) -> DataFrame:
    """``df`` sorted and checkpointed, with each row's partition and a number that rises within it."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return (df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
            .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
            .transform(checkpointed))


def _offsets(counts: DataFrame) -> DataFrame:
    """``counts`` (one row per partition) with the sum of ``_n`` over the partitions before."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
