"""Data-quality reports over the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import row_fingerprint

QUALITY_CHECKS = ["null_review_id", "null_stars", "stars_out_of_range", "null_date",
                  "orphan_business", "orphan_user", "null_business_id", "null_user_id",
                  "exact_copy", "conflicting_id"]


def _orphans(review: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """Review rows whose non-NULL key matches no row of ``dim``.

    Reviews are first counted per key (partial aggregation absorbs a hot
    key), so the anti-join sees one row per key on each side.
    """
    per_key = review.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return (per_key.join(known, key, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias(name)))


def review_quality_report(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Counts of the review-table problems the marts silently absorb, one row per check.

    An exact copy counts each extra occurrence once; a conflicting id counts
    each distinct row beyond the first for one non-NULL review_id.
    """
    stars = F.col("stars")
    simple = review.agg(
        F.count_if(F.col("review_id").isNull()).alias("null_review_id"),
        F.count_if(stars.isNull()).alias("null_stars"),
        F.count_if(stars.isNotNull() & ~stars.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("stars_out_of_range"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("business_id").isNull()).alias("null_business_id"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"))
    # Rows are identified by a SHA-256 fingerprint of all their columns, so the
    # shuffle moves (review_id, fingerprint) instead of whole rows and texts.
    distinct_rows = (review.select("review_id", row_fingerprint(review.columns).alias("fp"))
                     .groupBy("review_id", "fp").agg(F.count(F.lit(1)).alias("n")))
    copies = distinct_rows.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("exact_copy"),
        (F.count_if(F.col("review_id").isNotNull())
         - F.count_distinct("review_id")).cast("long").alias("conflicting_id"))
    wide = (simple
            .crossJoin(_orphans(review, business, "business_id", "orphan_business"))
            .crossJoin(_orphans(review, users, "user_id", "orphan_user"))
            .crossJoin(copies))
    return (wide.select(*[F.col(c).cast("long").alias(c) for c in QUALITY_CHECKS])
            .unpivot([], QUALITY_CHECKS, "check", "rows"))


def user_rating_bias_report(users: DataFrame, review: DataFrame) -> DataFrame:
    """Stored average stars of each users row against the stars it gives in reviews.

    One row per users row with at least one rated review; repeated users rows
    each give a row.
    """
    observed = (review.where(F.col("user_id").isNotNull() & F.col("stars").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("observed_reviews"),
                     F.avg("stars").alias("observed_mean")))
    return (users.select("user_id", F.col("average_stars").alias("stored_average"))
            .join(observed, "user_id", "inner")
            .select("user_id", "stored_average", "observed_reviews", "observed_mean",
                    (F.col("observed_mean") - F.col("stored_average")).alias("gap")))
