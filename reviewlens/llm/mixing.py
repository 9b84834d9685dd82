"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken as often as the source's target asks. Along the source
these expected copies are summed up from a random start, and a document is taken once
for each whole number that the sum passes in it. So each document comes as often as
expected, rounded up or down, and the source as a whole as well. Documents stand in the order of their
sizes; therefore the words taken also stay close to the target.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.places import with_places
from reviewlens.session import stored

#: Expected copies are counted in whole units of this size, so that sums are exact.
UNITS = 10 ** 9


def level_of(sources: DataFrame, share: float, most: float) -> float:
    """The target per unit of weight at which all targets sum up to ``share`` of all sizes.

    ``sources`` has ``size`` and ``weight``. A target stops at ``most`` times its source's size; what it would have
    got beyond that is shared again by weight, until no further source stops. Infinite if all stop.
    """
    level, stopped = 0.0, -1
    while True:
        full = F.col("size") * F.lit(most) <= F.col("weight") * F.lit(level)
        row = sources.agg(F.sum("size"), F.sum(F.when(full, F.col("size"))), F.sum(F.when(~full, F.col("weight")).cast("decimal(38,9)")), F.count(F.when(full, 1))).first()
        everything, held, weight, count = (value or 0 for value in row)
        if count == stopped or not weight:
            return level if weight else float("inf")
        level, stopped = float((Decimal(share) * everything - Decimal(most) * held) / weight), count


def plan_mix(docs: DataFrame, sources: DataFrame, *, size_col: str = "size", id_col: str = "doc_id", source_col: str = "source",
             share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes every row of ``docs``.

    ``sources`` has the source column and ``weight``, a positive number, once for each source (null is one). The mix
    holds ``share`` times the sizes of all documents, dealt to the sources by weight, but no source more
    than ``most`` times its size. Returns the id and source columns, ``size``, ``source_size``, ``target`` (of the source) and
    ``copies``, at most ``most`` rounded up. The same rows and seed give the same copies, whatever the partitions. Null
    sizes count as 0; a source without any size has target 0 and no copies; of repeated rows each counts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("of"), F.coalesce(F.col(size_col), F.lit(0)).cast("bigint").alias("size"))
    rows = stored(rows, "sizes")
    weights = sources.select(F.col(source_col).alias("weighed"), F.col("weight").cast("double").alias("weight"))
    totals = rows.groupBy("of").agg(F.sum("size").alias("size"))
    totals = stored(totals.join(weights, F.col("of").eqNullSafe(F.col("weighed"))).drop("weighed"), "source-sizes")
    target = F.least(F.col("size") * F.lit(most), F.when(F.col("size") > 0, F.col("weight") * F.lit(level_of(totals, share, most))).otherwise(0.0))
    targets = totals.select("of", F.col("size").alias("source_size"), target.alias("target"))
    expected = F.coalesce(F.floor(F.try_divide("target", "source_size") * UNITS), F.lit(0)).cast("decimal(19,0)")
    start = F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(UNITS)).cast("decimal(19,0)")

    def passed(place: Column) -> Column:
        """Whole numbers up to the sum of the expected copies of ``place`` documents."""
        total = start + place.cast("decimal(18,0)") * expected
        return ((total - total % UNITS) / UNITS).cast("bigint")

    return (with_places(rows, "of", ["size", "id"], targets)
            .select(F.col("id").alias(id_col), F.col("of").alias(source_col), "size", "source_size", "target",
                    (passed(F.col("place") + 1) - passed(F.col("place"))).alias("copies")))


def emit_copies(docs: DataFrame, plan: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as often as ``plan`` takes it, with ``copy`` from 1; ids must be unique, and rows with a null id are left out."""
    copies = plan.where("copies > 0").select(F.col(id_col).alias("taken_id"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(copies, docs[id_col] == copies["taken_id"]).drop("taken_id")
