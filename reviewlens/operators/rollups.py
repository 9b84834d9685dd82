"""Dashboard roll-ups over the marts.

Each takes a mart (or any frame with the same columns) and returns a small
lazy frame. Means here are plain means over the mart rows (means of means),
sums of an empty input are 0, and NULL group keys are dropped, which is what
a dashboard showing these marts displays.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as X
from .profiling import histogram


def _crossjoin_all(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


def overview_kpis(top_businesses: DataFrame | None, cities: DataFrame | None,
                  active_users: DataFrame | None, elite: DataFrame | None) -> DataFrame:
    """Row counts of four marts; a missing mart (None) gives NULL."""
    parts = []
    spark = next(df for df in (top_businesses, cities, active_users, elite) if df is not None).sparkSession
    for df, name in ((top_businesses, "top_businesses"), (cities, "cities_analyzed"),
                     (active_users, "active_users"), (elite, "elite_users")):
        if df is None:
            parts.append(spark.range(1).select(F.lit(None).cast("long").alias(name)))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias(name)))
    return _crossjoin_all(parts)


def city_review_volume(cities: DataFrame) -> DataFrame:
    """Series of city, total_reviews and avg_business_rating."""
    return cities.select("city", "total_reviews", "avg_business_rating")


def top_n(df: DataFrame, order, n: int | None) -> DataFrame:
    out = df.orderBy(*order)
    return out.limit(n) if n else out


def top_rated_businesses(top_businesses: DataFrame, n: int = 5) -> DataFrame:
    """First n businesses in the top-business mart's order."""
    order = [X.desc_nulls_first("avg_review_rating"), F.col("total_reviews").desc(),
             X.asc_nulls_last("business_id"), X.asc_nulls_last("name"), X.asc_nulls_last("city")]
    return top_n(top_businesses, order, n).select("name", "city", "avg_review_rating", "rating_category")


def most_active_users(engagement: DataFrame, n: int = 5) -> DataFrame:
    """First n users in the engagement mart's order."""
    order = [F.col("review_count").desc(), X.desc_nulls_first("avg_rating"),
             X.asc_nulls_last("user_id"), X.asc_nulls_last("name")]
    return top_n(engagement, order, n).select("name", "review_count", "user_category")


def shares(df: DataFrame, key: str) -> DataFrame:
    """Count and share of rows per value of ``key``; shares sum to 1.

    The total is a one-row aggregate joined by broadcast.
    """
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
            .crossJoin(F.broadcast(total))
            .select(key, "count", (F.col("count") / F.col("_total")).alias("share"))
            .orderBy(F.col("count").desc(), X.asc_nulls_last(key)))


def rating_category_shares(top_businesses: DataFrame) -> DataFrame:
    return shares(top_businesses, "rating_category")


def rating_category_stats(top_businesses: DataFrame) -> DataFrame:
    """Per rating category: mean rating, summed reviews, business count."""
    return (top_businesses.groupBy("rating_category")
            .agg(F.avg("avg_review_rating").alias("avg_review_rating"),
                 F.sum("total_reviews").alias("total_reviews"),
                 F.count("business_id").alias("business_id"))
            .orderBy(X.asc_nulls_last("rating_category")))


def best_rated_cities(cities: DataFrame, n: int = 5) -> DataFrame:
    return top_n(cities, [X.desc_nulls_last("avg_business_rating"), X.asc_nulls_last("city")], n)


def most_reviewed_cities(cities: DataFrame, n: int = 5) -> DataFrame:
    return top_n(cities, [X.desc_nulls_last("total_reviews"), X.asc_nulls_last("city")], n)


def top_categories_by_reviews(categories: DataFrame, n: int = 10) -> DataFrame:
    """Primary categories with the most reviews across city and category pairs."""
    agg = (categories.where(F.col("primary_category").isNotNull())
           .groupBy("primary_category")
           .agg(F.sum("business_count").alias("business_count"),
                F.sum("total_reviews").alias("total_reviews"),
                F.avg("avg_business_rating").alias("avg_business_rating")))
    return top_n(agg, [F.col("total_reviews").desc(), X.asc_nulls_last("primary_category")], n)


def filter_options(top_businesses: DataFrame) -> DataFrame:
    """Distinct non-NULL cities and primary categories offered as filters."""
    return (top_businesses
            .select(F.col("city").alias("city"), F.col("primary_category").alias("category"))
            .unpivot([], ["city", "category"], "facet", "value")
            .where(F.col("value").isNotNull())
            .distinct()
            .orderBy("facet", "value"))


def filter_businesses(top_businesses: DataFrame, city: str | None = None,
                      category: str | None = None, min_rating: float | None = None) -> DataFrame:
    """Top businesses narrowed by optional, AND-ed filters."""
    out = top_businesses
    if city is not None:
        out = out.where(F.col("city") == F.lit(city))
    if category is not None:
        out = out.where(F.col("primary_category") == F.lit(category))
    if min_rating is not None:
        out = out.where(F.col("avg_review_rating") >= F.lit(float(min_rating)))
    return out


def business_kpis(businesses: DataFrame) -> DataFrame:
    """Row count, mean rating, summed reviews and distinct cities.

    A business view without a city column (a single-city table) counts
    distinct primary categories in the last column instead.
    """
    spread = "city" if "city" in businesses.columns else "primary_category"
    return businesses.agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("avg_review_rating").alias("avg_rating"),
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("long").alias("total_reviews"),
        F.count_distinct(spread).alias("cities"))


def reviews_vs_rating(businesses: DataFrame) -> DataFrame:
    return businesses.select("name", "city", "total_reviews", "avg_review_rating")


def _group_stats(businesses: DataFrame, key: str, alias: str) -> DataFrame:
    return (businesses.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(alias))
            .agg(F.count(F.lit(1)).alias("business_count"),
                 F.avg("avg_review_rating").alias("avg_rating"),
                 F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("long").alias("total_reviews"))
            .orderBy(alias))


def category_stats(businesses: DataFrame) -> DataFrame:
    return _group_stats(businesses, "primary_category", "category")


def city_stats(businesses: DataFrame) -> DataFrame:
    return _group_stats(businesses, "city", "city")


def top_by_count(stats: DataFrame, key: str, n: int = 10) -> DataFrame:
    return top_n(stats, [F.col("business_count").desc(), X.asc_nulls_last(key)], n)


def top_by_rating(stats: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Top n by mean rating rounded to 6 places, so float noise cannot reorder ties."""
    return top_n(stats, [F.round("avg_rating", 6).desc_nulls_last(), X.asc_nulls_last(key)], n)


def top_categories_by_count(stats: DataFrame, n: int = 10) -> DataFrame:
    return top_by_count(stats, "category", n)


def top_categories_by_rating(stats: DataFrame, n: int = 10) -> DataFrame:
    return top_by_rating(stats, "category", n)


def top_cities_by_count(stats: DataFrame, n: int = 10) -> DataFrame:
    return top_by_count(stats, "city", n)


def top_cities_by_rating(stats: DataFrame, n: int = 10) -> DataFrame:
    return top_by_rating(stats, "city", n)


# Sort options of the detail table: column and direction; NULLs sort last.
BUSINESS_SORTS = {
    "name": ("name", "asc"),
    "rating": ("avg_review_rating", "desc"),
    "reviews": ("total_reviews", "desc"),
    "city": ("city", "asc"),
}


def business_details(businesses: DataFrame, sort_by: str = "name") -> DataFrame:
    """The filtered businesses as a detail table sorted by one of four keys."""
    if sort_by not in BUSINESS_SORTS:
        raise ValueError(f"sort_by must be one of {sorted(BUSINESS_SORTS)}")
    column, direction = BUSINESS_SORTS[sort_by]
    first = X.asc_nulls_last(column) if direction == "asc" else X.desc_nulls_last(column)
    order = [first, X.asc_nulls_last("business_id")]
    return (businesses.orderBy(*order)
            .select("name", "city", "primary_category",
                    F.col("avg_review_rating").alias("rating"),
                    F.col("total_reviews").alias("reviews"),
                    "rating_category"))


def user_kpis(engagement: DataFrame, elite: DataFrame) -> DataFrame:
    """Row counts of both user marts and mean activity of the engagement mart."""
    return (engagement.agg(F.count(F.lit(1)).alias("total_users"),
                           F.avg("review_count").alias("avg_review_count"),
                           F.avg("avg_rating").alias("avg_rating"))
            .crossJoin(elite.agg(F.count(F.lit(1)).alias("elite_users")))
            .select("total_users", "elite_users", "avg_review_count", "avg_rating"))


def user_category_shares(engagement: DataFrame) -> DataFrame:
    return shares(engagement, "user_category")


def user_category_stats(engagement: DataFrame) -> DataFrame:
    cols = ["review_count", "avg_rating", "useful_votes", "funny_votes", "cool_votes"]
    return (engagement.groupBy("user_category")
            .agg(*[F.avg(c).alias(c) for c in cols])
            .orderBy(X.asc_nulls_last("user_category")))


def top_elite_users(elite: DataFrame, n: int = 10) -> DataFrame:
    return (top_n(elite, [X.desc_nulls_last("review_count"), X.asc_nulls_last("user_id")], n)
            .select("name", "review_count", "avg_rating", "useful_votes", "funny_votes", "cool_votes"))


def sentiment_shares(sentiments: DataFrame) -> DataFrame:
    return shares(sentiments, "sentiment")


def sentiment_stats(sentiments: DataFrame) -> DataFrame:
    return (sentiments.groupBy("sentiment")
            .agg(F.avg("total_reviews").alias("total_reviews"),
                 F.avg("avg_rating_given").alias("avg_rating_given"))
            .orderBy(X.asc_nulls_last("sentiment")))


def interaction_type_counts(interactions: DataFrame) -> DataFrame:
    return (interactions.groupBy("interaction_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), X.asc_nulls_last("interaction_type")))


def interaction_type_stats(interactions: DataFrame) -> DataFrame:
    return (interactions.groupBy("interaction_type")
            .agg(F.avg("interaction_count").alias("interaction_count"),
                 F.avg("avg_rating").alias("avg_rating"))
            .orderBy(X.asc_nulls_last("interaction_type")))


def activity_over_time(timeline: DataFrame) -> DataFrame:
    """Users and reviews per first-review timestamp (the full timestamp)."""
    return (timeline.where(F.col("activity_date").isNotNull())
            .groupBy("activity_date")
            .agg(F.sum("user_count").alias("user_count"),
                 F.sum("review_count").alias("review_count"),
                 F.avg("avg_rating").alias("avg_rating"))
            .orderBy("activity_date"))


def compliment_type_shares(compliments: DataFrame) -> DataFrame:
    return shares(compliments, "compliment_type")


def top_complimented_names(compliments: DataFrame, n: int = 10) -> DataFrame:
    """Names with the most compliments; users sharing a name merge."""
    agg = (compliments.where(F.col("user_name").isNotNull())
           .groupBy("user_name").agg(F.sum("compliment_count").alias("compliment_count")))
    return top_n(agg, [X.desc_nulls_last("compliment_count"), X.asc_nulls_last("user_name")], n)


def dashboard_histograms(top_businesses: DataFrame, active_users: DataFrame, elite_users: DataFrame) -> DataFrame:
    """The histograms of ratings and review counts that the dashboard draws, one row per chart and filled bin."""
    charts = [("user_reviews", active_users, "review_count", 30), ("user_rating", active_users, "avg_rating", 20),
              ("business_rating", top_businesses, "avg_review_rating", 20),
              ("elite_reviews", elite_users, "review_count", 20), ("elite_rating", elite_users, "avg_rating", 15)]
    parts = [histogram(rows, column, bins).select(F.lit(chart).alias("chart"), "*") for chart, rows, column, bins in charts]
    return functools.reduce(DataFrame.unionByName, parts)
