"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``larger`` the neighbours above the node, else those below and the node itself.
    """
    pairs = _both_ways(links) if larger else links
    centre = pairs.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("c"), F.least("a", "low").alias("low"))
    joined = pairs.join(centre, pairs["a"] == centre["c"])
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            centre.select(F.col("c").alias("a"), F.col("low").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b): every linked node and the smallest node of its component, itself left out.

    ``links`` holds pairs of comparable, non-null nodes ``a`` > ``b``. Each turn points the
    neighbours of every node at the smallest one (first the larger neighbours,
    then the smaller) until the links stay as they are; the number of turns grows with
    the logarithm of the number of nodes. No more links than at the start are kept at any time.
    """
    state = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links
        state = found
