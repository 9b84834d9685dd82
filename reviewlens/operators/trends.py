"""Activity over time: monthly city volume, yearly rating trends, combined activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def business_cities(business: DataFrame) -> DataFrame:
    """Distinct (business_id, city) pairs; NULL city is kept as its own value."""
    return business.where(F.col("business_id").isNotNull()).select("business_id", "city").distinct()


def monthly_review_volume_by_city(review: DataFrame, business: DataFrame) -> DataFrame:
    """Reviews and mean stars per city and month, with the city's running total.

    Reviews are first reduced to one row per (business_id, month), so the
    join to the business cities sees a few rows per business however many
    reviews it has. The running total is a window over one city's months.
    """
    per_business_month = (review
                          .where(F.col("date").isNotNull() & F.col("business_id").isNotNull())
                          .groupBy("business_id", F.trunc(F.col("date").cast("date"), "month").alias("month"))
                          .agg(F.count(F.lit(1)).alias("n"),
                               F.count("stars").alias("rated"),
                               F.sum("stars").alias("stars_sum")))
    per_city_month = (per_business_month.join(business_cities(business), "business_id", "inner")
                      .groupBy("city", "month")
                      .agg(F.sum("n").alias("reviews"),
                           F.try_divide(F.sum("stars_sum"), F.sum("rated")).alias("mean_stars")))
    running = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (per_city_month
            .withColumn("cumulative_reviews", F.sum("reviews").over(running))
            .select("city", "month", "reviews", "mean_stars", "cumulative_reviews"))


def business_rating_trend(review: DataFrame) -> DataFrame:
    """Yearly review count and mean stars per business, with the change from its previous year."""
    yearly = (review
              .where(F.col("business_id").isNotNull() & F.col("stars").isNotNull()
                     & F.col("date").isNotNull())
              .groupBy("business_id", F.year("date").alias("year"))
              .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))
    previous = Window.partitionBy("business_id").orderBy("year")
    return yearly.withColumn("change", F.col("mean_stars") - F.lag("mean_stars").over(previous))


def business_activity_summary(review: DataFrame, tip: DataFrame) -> DataFrame:
    """Reviews, tips, tip compliments and first and last activity per business.

    Both feedback tables are projected to one shape and unioned, so one
    aggregation (with map-side partial aggregation) covers them.
    """
    reviews = review.where(F.col("business_id").isNotNull()).select(
        "business_id", F.lit(1).alias("is_review"), F.lit(0).alias("is_tip"),
        F.lit(None).cast("long").alias("compliments"), "date")
    tips = tip.where(F.col("business_id").isNotNull()).select(
        "business_id", F.lit(0).alias("is_review"), F.lit(1).alias("is_tip"),
        F.col("compliment_count").alias("compliments"), "date")
    return (reviews.unionByName(tips)
            .groupBy("business_id")
            .agg(F.sum("is_review").cast("long").alias("reviews"),
                 F.sum("is_tip").cast("long").alias("tips"),
                 F.coalesce(F.sum("compliments"), F.lit(0)).cast("long").alias("tip_compliments"),
                 F.min("date").alias("first_activity"),
                 F.max("date").alias("last_activity")))


def tip_activity_by_month(tip: DataFrame, business: DataFrame) -> DataFrame:
    """Tips and tip compliments per city and month, with the city's running total of tips.

    Tips are reduced to one row per (business_id, month) before they meet the cities.
    """
    per_business = (tip.where(F.col("date").isNotNull() & F.col("business_id").isNotNull())
                    .groupBy("business_id", F.trunc(F.col("date").cast("date"), "month").alias("month"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("compliment_count", F.lit(0))).alias("compliments")))
    per_city = (per_business.join(business_cities(business), "business_id")
                .groupBy("city", "month").agg(F.sum("n").alias("tips"), F.sum("compliments").alias("tip_compliments")))
    running = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_city.withColumn("cumulative_tips", F.sum("tips").over(running))


def reviewer_retention_cohorts(review: DataFrame) -> DataFrame:
    """How many reviewers who started in a given year still write in each later year.

    A reviewer's cohort is the year of the first review. Every cohort has a row for each year up to the
    latest one of all reviews, also when nobody wrote. Reviews are reduced to each reviewer's years first.
    """
    active = (review.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
              .groupBy("user_id").agg(F.collect_set(F.year("date")).alias("years"))
              .select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
              .groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("active_users")))
    latest = F.broadcast(active.agg(F.max("year").alias("latest")))
    cohorts = (active.where(F.col("year") == F.col("cohort_year")).crossJoin(latest)
               .select("cohort_year", F.col("active_users").alias("cohort_users"), F.explode(F.sequence("cohort_year", "latest")).alias("year")))
    return (cohorts.join(active, ["cohort_year", "year"], "left")
            .select("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since"), "cohort_users",
                    F.coalesce("active_users", F.lit(0)).alias("active_users"),
                    (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).alias("retention")))
