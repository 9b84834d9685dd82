"""Bounded-error answers from mergeable sketches.

Each sketch is built per partition and merged, so memory per task is fixed
whatever the data size, and hot keys never gather raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .profiling import approx_quartiles
from .trends import business_cities

USER_NUMERIC_COLUMNS = ["review_count", "useful", "funny", "cool", "fans", "average_stars"]


def approx_distinct_reviewers_by_city(review: DataFrame, business: DataFrame,
                                      lg_config_k: int = 12) -> DataFrame:
    """Exact reviews and estimated distinct reviewers per city.

    Reviews are reduced to one HyperLogLog sketch of user_id per business
    (relative standard error about 1.04 / sqrt(2^lg_config_k), 1.6% at the
    default). The sketches join the business cities and are unioned per
    city, so a review never travels through the join itself.
    """
    per_business = (review.where(F.col("business_id").isNotNull())
                    .groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")))
    return (per_business.join(business_cities(business), "business_id", "inner")
            .groupBy("city")
            .agg(F.sum("n").alias("reviews"),
                 F.hll_union_agg("sketch").alias("sketch"))
            .select("city", "reviews",
                    F.hll_sketch_estimate("sketch").cast("double").alias("reviewers_estimate")))


def approx_user_quartiles(users: DataFrame, columns=USER_NUMERIC_COLUMNS,
                          accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles of the users' numeric columns."""
    return approx_quartiles(users, list(columns), accuracy)


def heavy_hitter_businesses(review: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses drawing at least ``min_share`` of the reviews with a business_id.

    Counting per business with partial aggregation is exact and keeps one
    counter per business per task; the total is a one-row aggregate joined
    by broadcast, so nothing is collected to the driver.
    """
    keyed = review.where(F.col("business_id").isNotNull()).select("business_id")
    counts = keyed.groupBy("business_id").agg(F.count(F.lit(1)).cast("double").alias("reviews_estimate"))
    total = keyed.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("reviews_estimate") >= F.col("_n") * F.lit(min_share))
            .select("business_id", "reviews_estimate",
                    (F.col("reviews_estimate") / F.col("_n")).alias("share")))
