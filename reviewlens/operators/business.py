"""Business and city marts.

All five marts describe business rows inner-joined to their reviews, where a
business row present k times repeats its reviews k times and business-side
averages are taken over the joined rows (so a business weighs by its reviews).

Plan shape. Joining the raw review table to businesses would shuffle every
review, and the most reviewed business would land in one task. Instead the
reviews are first reduced to one row per business_id (map-side partial
aggregation absorbs a hot business), and every joined-row statistic is
rebuilt from per-business sums:

    joined rows of a business row  = r_rows
    mean over joined rows          = sum(w * x) / sum(w)
    sample variance                = (sum(w x^2) - sum(w x)^2 / sum(w)) / (sum(w) - 1)

The join is then one row per business on each side and needs no broadcast
of a table that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import functions as X


def review_stats_by_business(review: DataFrame) -> DataFrame:
    """One row per non-NULL business_id with the sums every mart needs.

    r_rows counts all review rows, r_ids those with a review_id, r_rated
    those with stars; r_sum, r_sumsq, r_min and r_max are over non-NULL stars.
    """
    stars = F.col("stars")
    return (review
            .where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("r_rows"),
                 F.count("review_id").alias("r_ids"),
                 F.count(stars).alias("r_rated"),
                 F.sum(stars).alias("r_sum"),
                 F.sum(stars * stars).alias("r_sumsq"),
                 F.min(stars).alias("r_min"),
                 F.max(stars).alias("r_max")))


def business_review_rows(business: DataFrame, review_stats: DataFrame,
                         columns=("business_id", "name", "city", "stars",
                                  "review_count", "categories")) -> DataFrame:
    """Each business row (repeats kept) with the review sums of its id.

    Businesses without reviews drop out, as in an inner join.
    """
    return business.select(*columns).join(review_stats, "business_id", "inner")


def _weighted(value: Column, weight: Column):
    """sum(w), sum(w*x), sum(w*x^2) over rows where x is not NULL."""
    w = F.when(value.isNotNull(), weight)
    return (F.sum(w), F.sum(w * value), F.sum(w * value * value))


def _group_stats(rows: DataFrame, keys, thresholds=()) -> DataFrame:
    """Joined-row statistics per group, with distinct businesses counted exactly.

    Rows are first reduced to one row per group and business_id (summing the
    weighted terms and flagging whether any copy reaches each listed-stars
    threshold), then per group. Distinct counts become plain counts and sums,
    so the business rows are shuffled once instead of once per distinct
    aggregate.
    """
    weight = F.col("r_rows")
    b_n, b_s1, b_s2 = _weighted(F.col("stars"), weight)
    rc_n, rc_s1, _ = _weighted(F.col("review_count").cast("double"), weight)
    per_business = (rows.groupBy(*keys, "business_id")
                    .agg(F.sum("r_ids").alias("r_ids"),
                         b_n.alias("_b_n"), b_s1.alias("_b_s1"), b_s2.alias("_b_s2"),
                         F.sum("r_rated").alias("_r_n"), F.sum("r_sum").alias("_r_s1"),
                         F.sum("r_sumsq").alias("_r_s2"),
                         rc_n.alias("_rc_n"), rc_s1.alias("_rc_s1"),
                         *[F.max((F.col("stars") >= t).cast("int")).alias(name) for name, t in thresholds]))
    sums = ["_b_n", "_b_s1", "_b_s2", "_r_n", "_r_s1", "_r_s2", "_rc_n", "_rc_s1"]
    return (per_business.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_businesses"),
                 F.sum("r_ids").alias("total_reviews"),
                 *[F.sum(c).alias(c) for c in sums],
                 *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in thresholds]))


def top_businesses_all_cities(business: DataFrame, review: DataFrame, min_stars: float = 3.5,
                              review_count_over: int = 10, min_reviews: int = 15,
                              limit: int | None = 50, review_stats: DataFrame | None = None) -> DataFrame:
    """Established businesses ranked by the mean stars of their reviews.

    Keeps business rows with listed stars >= min_stars and a stored counter
    above review_count_over, groups them with their reviews by the business
    columns and keeps groups with at least min_reviews review ids.
    """
    keys = ["business_id", "name", "city", "stars", "review_count", "categories"]
    stats = review_stats if review_stats is not None else review_stats_by_business(review)
    groups = (business
              .where((F.col("stars") >= min_stars) & (F.col("review_count") > review_count_over))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")))
    k = F.col("copies")
    joined = groups.join(stats, "business_id", "inner")
    out = (joined
           .withColumn("total_reviews", k * F.col("r_ids"))
           .where(F.col("total_reviews") >= min_reviews)
           .select(
               "business_id", "name", "city",
               F.col("stars").alias("business_stars"),
               F.col("review_count").alias("business_review_count"),
               "total_reviews",
               X.weighted_mean(F.col("r_sum"), F.col("r_rated")).alias("avg_review_rating"),
               F.col("r_min").alias("min_review_rating"),
               F.col("r_max").alias("max_review_rating"),
               X.sample_stddev(k * F.col("r_rated"), k * F.col("r_sum"),
                               k * F.col("r_sumsq")).alias("rating_stddev"),
               "categories"))
    out = (out
           .withColumn("rating_category", X.rating_category("avg_review_rating"))
           .withColumn("primary_category", X.primary_category("categories"))
           .drop("categories"))
    order = [X.desc_nulls_first("avg_review_rating"), F.col("total_reviews").desc(),
             X.asc_nulls_last("business_id"), X.asc_nulls_last("name"), X.asc_nulls_last("city"),
             X.asc_nulls_last("business_stars"), X.asc_nulls_last("business_review_count"),
             X.asc_nulls_last("primary_category")]
    out = out.orderBy(*order)
    return out.limit(limit) if limit else out


def city_comparison_enhanced(business: DataFrame, review: DataFrame, min_reviews: int = 100,
                             limit: int | None = 30, review_stats: DataFrame | None = None) -> DataFrame:
    """Busy cities compared on volume, rating level and spread, and tier counts."""
    stats = review_stats if review_stats is not None else review_stats_by_business(review)
    rows = business_review_rows(business, stats)
    tiers = [("excellent_businesses", 4.5), ("very_good_businesses", 4.0), ("good_businesses", 3.5)]
    agg = _group_stats(rows, ["city"], tiers).where(F.col("total_reviews") >= min_reviews)
    out = agg.select(
        "city", "total_businesses", "total_reviews",
        X.weighted_mean("_b_s1", "_b_n").alias("avg_business_rating"),
        X.weighted_mean("_r_s1", "_r_n").alias("avg_review_rating"),
        X.weighted_mean("_rc_s1", "_rc_n").alias("avg_review_count_per_business"),
        X.sample_stddev("_b_n", "_b_s1", "_b_s2").alias("business_rating_stddev"),
        X.sample_stddev("_r_n", "_r_s1", "_r_s2").alias("review_rating_stddev"),
        "excellent_businesses", "very_good_businesses", "good_businesses",
    ).orderBy(F.col("total_reviews").desc(), X.asc_nulls_last("city"))
    return out.limit(limit) if limit else out


def category_analysis(business: DataFrame, review: DataFrame, min_reviews: int = 20,
                      limit: int | None = 100, review_stats: DataFrame | None = None) -> DataFrame:
    """Each city and primary category pair by businesses, reviews and ratings."""
    stats = review_stats if review_stats is not None else review_stats_by_business(review)
    listed = (business.where(X.is_filled("categories"))
              .withColumn("primary_category", X.primary_category("categories")))
    rows = business_review_rows(listed, stats, columns=("business_id", "city", "primary_category",
                                                       "stars", "review_count"))
    agg = _group_stats(rows, ["city", "primary_category"]).where(F.col("total_reviews") >= min_reviews)
    out = agg.select(
        "city", "primary_category",
        F.col("total_businesses").alias("business_count"),
        "total_reviews",
        X.weighted_mean("_b_s1", "_b_n").alias("avg_business_rating"),
        X.weighted_mean("_r_s1", "_r_n").alias("avg_review_rating"),
        X.weighted_mean("_rc_s1", "_rc_n").alias("avg_review_count"),
    ).orderBy(F.col("total_reviews").desc(), X.desc_nulls_first("avg_review_rating"),
              X.asc_nulls_last("city"), X.asc_nulls_last("primary_category"))
    return out.limit(limit) if limit else out


def top_performing_cities(business: DataFrame, review: DataFrame, min_reviews: int = 50,
                          limit: int | None = 20, review_stats: DataFrame | None = None) -> DataFrame:
    """Cities ranked by review-weighted business rating, with the well-rated share."""
    stats = review_stats if review_stats is not None else review_stats_by_business(review)
    rows = business_review_rows(business, stats)
    tiers = [("excellent_count", 4.5), ("very_good_count", 4.0)]
    agg = _group_stats(rows, ["city"], tiers).where(F.col("total_reviews") >= min_reviews)
    out = agg.select(
        "city", "total_businesses", "total_reviews",
        X.weighted_mean("_b_s1", "_b_n").alias("avg_business_rating"),
        X.weighted_mean("_r_s1", "_r_n").alias("avg_review_rating"),
        "excellent_count", "very_good_count",
        X.percentage("very_good_count", "total_businesses").alias("high_rated_percentage"),
    ).orderBy(X.desc_nulls_first("avg_business_rating"), F.col("total_reviews").desc(),
              X.asc_nulls_last("city"))
    return out.limit(limit) if limit else out


def rating_tiers_analysis(business: DataFrame, review: DataFrame, min_reviews: int = 10,
                          review_stats: DataFrame | None = None) -> DataFrame:
    """Each city by listed-rating tier: businesses, reviews and observed ratings."""
    stats = review_stats if review_stats is not None else review_stats_by_business(review)
    tiered = business.withColumn("rating_tier", X.rating_tier("stars"))
    rows = business_review_rows(tiered, stats, columns=("business_id", "city", "rating_tier",
                                                       "stars", "review_count"))
    agg = _group_stats(rows, ["city", "rating_tier"]).where(F.col("total_reviews") >= min_reviews)
    return (agg.select(
        "city", "rating_tier",
        F.col("total_businesses").alias("business_count"),
        "total_reviews",
        X.weighted_mean("_r_s1", "_r_n").alias("avg_review_rating"),
        X.weighted_mean("_rc_s1", "_rc_n").alias("avg_review_count"),
    ).orderBy(X.asc_nulls_last("city"), X.rating_tier_rank("rating_tier")))


def business_labels(business: DataFrame, review: DataFrame) -> DataFrame:
    """Primary category, listed-rating tier and observed-rating category per business row."""
    means = (review.where(F.col("business_id").isNotNull())
             .groupBy("business_id")
             .agg(F.avg("stars").alias("mean_review_stars")))
    return (business.select("business_id", "categories", "stars")
            .join(means, "business_id", "left")
            .select("business_id",
                    X.primary_category("categories").alias("primary_category"),
                    X.rating_tier("stars").alias("rating_tier"),
                    "mean_review_stars",
                    X.rating_category("mean_review_stars").alias("rating_category")))
