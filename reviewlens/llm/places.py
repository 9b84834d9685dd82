"""The place of every row within its group, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import stored


def with_places(rows: DataFrame, group: str, order: list[str], of_group: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``place`` (from 0 in ascending ``order``, nulls first) and ``members`` (rows of the group).

    Rows are sorted across partitions, so a group may fill many of them. A partition's part of a
    group learns how many rows of it stand in earlier partitions; that table has about one row for
    each partition and group. The columns of ``of_group`` (one row per group) reach the rows through it
    as well, so no task receives a whole group. Null is a group. Equal rows may take each
    other's places.
    """
    by = [group, *order, "tie"]
    ranged = (rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by).drop("tie")
              .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    ranged = stored(ranged, "in-order")
    before = Window.partitionBy("run_of").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ranged.groupBy(F.col("part").alias("in_part"), F.col(group).alias("run_of")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
            .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .withColumn("members", F.sum("n").over(Window.partitionBy("run_of"))).drop("n"))
    if of_group is not None:
        runs = runs.join(of_group.withColumnRenamed(group, "group"), F.col("run_of").eqNullSafe(F.col("group"))).drop("group")
    return (ranged.join(runs, (ranged["part"] == runs["in_part"]) & ranged[group].eqNullSafe(runs["run_of"]))
            .withColumn("place", F.col("earlier") + F.col("at") - F.col("first"))
            .drop("part", "at", "in_part", "run_of", "first", "earlier"))
