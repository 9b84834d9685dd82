"""User marts and labels.

Plan shape. Reviews are reduced before they meet the users table: to one row
per user_id for the marts that only need review sums, and to one row per
(user_id, business_id) pair for the marts that also need business columns.
Partial aggregation on the map side absorbs a user who writes a large share
of the reviews. The pair rows then meet a per-business summary through
``skew_join``, which splits the most reviewed businesses across tasks.

A users row present k times in one group repeats its reviews k times, so
counts and sums are multiplied by the group's row count; means are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as X
from ..schemas import COMPLIMENT_COLUMNS
from .joins import hot_keys, skew_join


def user_engagement(users: DataFrame, review_count_over: int = 50, limit: int | None = 50) -> DataFrame:
    """The most prolific users by stored review counter, with segment labels."""
    out = (users.where(F.col("review_count") > review_count_over)
           .select("user_id", "name", "review_count",
                   F.col("average_stars").alias("avg_rating"),
                   F.col("useful").alias("useful_votes"),
                   F.col("funny").alias("funny_votes"),
                   F.col("cool").alias("cool_votes"),
                   "fans",
                   X.elite_status("elite").alias("elite_status"),
                   X.user_category("review_count").alias("user_category"))
           .orderBy(F.col("review_count").desc(), X.desc_nulls_first("avg_rating"),
                    X.asc_nulls_last("user_id"), X.asc_nulls_last("name")))
    return out.limit(limit) if limit else out


def review_stats_by_user(review: DataFrame) -> DataFrame:
    """One row per non-NULL user_id with review counts, star sums and dates."""
    stars = F.col("stars")
    return (review.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("r_rows"),
                 F.count("review_id").alias("r_ids"),
                 F.count(stars).alias("r_rated"),
                 F.sum(stars).alias("r_sum"),
                 F.sum(stars * stars).alias("r_sumsq"),
                 F.count_if(stars >= 4).alias("r_pos"),
                 F.count_if(stars <= 2).alias("r_neg"),
                 F.count_if(stars == 3).alias("r_neu"),
                 F.min("date").alias("r_first"),
                 F.max("date").alias("r_last"),
                 F.count_distinct(F.year("date")).alias("r_years")))


def business_summary(business: DataFrame) -> DataFrame:
    """One row per business_id: row copies, listed-star sums and its cities.

    ``cities`` holds the distinct non-NULL cities of the copies of one id,
    which is bounded by the handful of copies an id can have.
    """
    return (business.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("b_copies"),
                 F.count("stars").alias("b_rated"),
                 F.sum("stars").alias("b_sum"),
                 F.collect_set("city").alias("b_cities")))


def review_pairs(review: DataFrame, keep_null_users: bool = False) -> DataFrame:
    """One row per (user_id, business_id) with review counts, star sums and dates.

    A NULL business_id is kept as its own pair so left joins can still count
    those reviews; NULL user_ids are dropped unless ``keep_null_users``
    (the pairs then also carry every review for per-business sums).
    """
    stars = F.col("stars")
    rows = review if keep_null_users else review.where(F.col("user_id").isNotNull())
    return (rows.groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("p_rows"),
                 F.count("review_id").alias("p_ids"),
                 F.count(stars).alias("p_rated"),
                 F.sum(stars).alias("p_sum"),
                 F.sum(stars * stars).alias("p_sumsq"),
                 F.min(stars).alias("p_min"),
                 F.max(stars).alias("p_max"),
                 F.min("date").alias("p_first"),
                 F.max("date").alias("p_last")))


def business_stats_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per-business review sums (as ``business.review_stats_by_business``) rolled up from pairs."""
    return (pairs.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.sum("p_rows").alias("r_rows"), F.sum("p_ids").alias("r_ids"),
                 F.sum("p_rated").alias("r_rated"), F.sum("p_sum").alias("r_sum"),
                 F.sum("p_sumsq").alias("r_sumsq"), F.min("p_min").alias("r_min"),
                 F.max("p_max").alias("r_max")))


def pairs_with_business(pairs: DataFrame, summary: DataFrame, how: str = "left",
                        hot: DataFrame | None = None) -> DataFrame:
    """Review pairs joined to the business summary, one row per pair and city.

    Joined-row weights: a pair matching c copies stands for p_rows * c rows
    (p_rows when unmatched in a left join). The pair is repeated once per
    distinct city of its business; ``first_city`` marks the row that carries
    the sums, so they are counted once. ``hot`` lists the most reviewed
    businesses (see ``joins.hot_keys``); by default it is found from the pairs.
    """
    joined = skew_join(pairs, summary, "business_id", how=how, hot=hot)
    copies = F.coalesce(F.col("b_copies"), F.lit(1))
    joined = (joined
              .withColumn("matched", F.col("b_copies").isNotNull())
              .withColumn("w_ids", F.col("p_ids") * copies)
              .withColumn("w_rated", F.col("p_rated") * copies)
              .withColumn("w_sum", F.col("p_sum") * copies)
              .withColumn("w_b_rated", F.col("p_rows") * F.col("b_rated"))
              .withColumn("w_b_sum", F.col("p_rows") * F.col("b_sum")))
    return (joined
            .select("*", F.posexplode_outer("b_cities").alias("city_pos", "city"))
            .withColumn("first_city", F.coalesce(F.col("city_pos"), F.lit(0)) == 0)
            .drop("b_cities", "city_pos"))


def _once(c):
    return F.when(F.col("first_city"), F.col(c) if isinstance(c, str) else c)


def _user_groups(users: DataFrame, keys, predicate) -> DataFrame:
    """Kept users rows grouped by the mart's keys, with their row count."""
    return users.where(predicate).groupBy(*keys).agg(F.count(F.lit(1)).alias("u_copies"))


def user_business_interactions(users: DataFrame, review: DataFrame, business: DataFrame,
                               review_count_over: int = 20, limit: int | None = 30,
                               pairs: DataFrame | None = None) -> DataFrame:
    """How widely active users review: businesses, cities, ratings and dates."""
    keys = ["user_id", "name", "average_stars"]
    groups = _user_groups(users, keys, F.col("review_count") > review_count_over)
    if pairs is None:
        kept = review.join(groups.select("user_id").distinct(), "user_id", "left_semi")
        pairs = pairs_with_business(review_pairs(kept), business_summary(business), how="inner",
                                    hot=hot_keys(review, "business_id"))
    matched = pairs.where(F.col("matched"))
    # Pairs are unique per (user_id, business_id), so counting first-city rows
    # counts distinct businesses without a distinct aggregate.
    per_user = (matched.groupBy("user_id")
                .agg(F.sum(_once("w_ids")).alias("n_ids"),
                     F.sum(_once("w_rated")).alias("n_rated"),
                     F.sum(_once("w_sum")).alias("s_stars"),
                     F.sum(_once("w_b_rated")).alias("n_b_rated"),
                     F.sum(_once("w_b_sum")).alias("s_b_stars"),
                     F.count_if(F.col("first_city")).alias("unique_businesses_reviewed"),
                     F.count_distinct("city").alias("cities_reviewed"),
                     F.min("p_first").alias("first_review_date"),
                     F.max("p_last").alias("last_review_date")))
    k = F.col("u_copies")
    out = (groups.join(per_user, "user_id", "inner")
           .select("user_id",
                   F.col("name").alias("user_name"),
                   F.col("average_stars").alias("user_avg_rating"),
                   (k * F.col("n_ids")).alias("total_reviews_written"),
                   "unique_businesses_reviewed",
                   X.weighted_mean("s_stars", "n_rated").alias("avg_review_rating_given"),
                   X.weighted_mean("s_b_stars", "n_b_rated").alias("avg_business_rating_reviewed"),
                   "cities_reviewed", "first_review_date", "last_review_date")
           .withColumn("interaction_count", F.col("total_reviews_written"))
           .withColumn("avg_rating", F.col("avg_review_rating_given"))
           .withColumn("interaction_type", X.interaction_type("total_reviews_written"))
           .orderBy(F.col("total_reviews_written").desc(), X.desc_nulls_first("avg_review_rating_given"),
                    X.asc_nulls_last("user_id"), X.asc_nulls_last("user_name"),
                    X.asc_nulls_last("user_avg_rating")))
    return out.limit(limit) if limit else out


def user_sentiment(users: DataFrame, review: DataFrame, review_count_over: int = 30,
                   limit: int | None = 25, user_stats: DataFrame | None = None) -> DataFrame:
    """Each active user's reviews split into positive, neutral and negative by stars."""
    keys = ["user_id", "name", "average_stars"]
    groups = _user_groups(users, keys, F.col("review_count") > review_count_over)
    stats = user_stats if user_stats is not None else review_stats_by_user(review)
    k = F.col("u_copies")
    out = (groups.join(stats, "user_id", "inner")
           .select("user_id", "name",
                   F.col("average_stars").alias("user_avg_rating"),
                   (k * F.col("r_ids")).alias("total_reviews"),
                   X.weighted_mean("r_sum", "r_rated").alias("avg_rating_given"),
                   X.sample_stddev(k * F.col("r_rated"), k * F.col("r_sum"),
                                   k * F.col("r_sumsq")).alias("rating_consistency"),
                   (k * F.col("r_pos")).alias("positive_reviews"),
                   (k * F.col("r_neg")).alias("negative_reviews"),
                   (k * F.col("r_neu")).alias("neutral_reviews"))
           .withColumn("positive_review_percentage", X.percentage("positive_reviews", "total_reviews"))
           .withColumn("negative_review_percentage", X.percentage("negative_reviews", "total_reviews"))
           .withColumn("sentiment", X.sentiment("avg_rating_given"))
           .orderBy(F.col("total_reviews").desc(), X.desc_nulls_first("avg_rating_given"),
                    X.asc_nulls_last("user_id"), X.asc_nulls_last("name"),
                    X.asc_nulls_last("user_avg_rating")))
    return out.limit(limit) if limit else out


def user_compliments(users: DataFrame, limit: int | None = 30) -> DataFrame:
    """Users ranked by compliments received, naming the first kind they got."""
    out = (users
           .withColumn("total_compliments", X.total_compliments())
           .where(F.col("total_compliments") > 0)
           .withColumn("primary_compliment_type", X.primary_compliment_type())
           .select("user_id", F.col("name").alias("user_name"), "review_count", "average_stars",
                   *COMPLIMENT_COLUMNS, "total_compliments", "primary_compliment_type",
                   F.col("primary_compliment_type").alias("compliment_type"),
                   F.col("total_compliments").alias("compliment_count"))
           .orderBy(F.col("total_compliments").desc(), X.desc_nulls_first("review_count"),
                    X.asc_nulls_last("user_id"), X.asc_nulls_last("user_name")))
    return out.limit(limit) if limit else out


def user_activity_timeline(users: DataFrame, review: DataFrame, review_count_over: int = 10,
                           limit: int | None = 25, user_stats: DataFrame | None = None) -> DataFrame:
    """First and last review, active years and observed mean rating per active user."""
    keys = ["user_id", "name", "member_since", "review_count", "average_stars"]
    groups = _user_groups(users, keys, F.col("review_count") > review_count_over)
    stats = user_stats if user_stats is not None else review_stats_by_user(review)
    k = F.col("u_copies")
    mean = X.weighted_mean("r_sum", "r_rated")
    out = (groups.join(stats, "user_id", "inner")
           .select("user_id", "name", "member_since",
                   F.col("review_count").alias("user_total_reviews"),
                   "average_stars",
                   (k * F.col("r_ids")).alias("reviews_in_dataset"),
                   F.col("r_first").alias("earliest_review_date"),
                   F.col("r_last").alias("latest_review_date"),
                   X.round_half_away(mean, 2).alias("avg_rating_in_dataset"),
                   F.col("r_years").alias("active_years"),
                   F.col("r_first").alias("activity_date"),
                   (k * F.col("r_ids")).alias("review_count"),
                   mean.alias("avg_rating"),
                   F.lit(1).cast("long").alias("user_count"))
           .orderBy(F.col("reviews_in_dataset").desc(), X.desc_nulls_first("avg_rating_in_dataset"),
                    X.asc_nulls_last("user_id"), X.asc_nulls_last("name"),
                    X.asc_nulls_last("member_since"), X.asc_nulls_last("user_total_reviews"),
                    X.asc_nulls_last("average_stars")))
    return out.limit(limit) if limit else out


def elite_users(users: DataFrame, review: DataFrame, business: DataFrame,
                limit: int | None = 20, pairs: DataFrame | None = None) -> DataFrame:
    """Elite users with their observed reviews, cities and businesses, reviews or not."""
    keys = ["user_id", "name", "review_count", "average_stars", "useful", "funny", "cool",
            "fans", "elite"]
    groups = _user_groups(users, keys, X.is_filled("elite"))
    if pairs is None:
        elite_reviews = review.join(groups.select("user_id").distinct(), "user_id", "left_semi")
        pairs = pairs_with_business(review_pairs(elite_reviews), business_summary(business),
                                    how="left", hot=hot_keys(review, "business_id"))
    per_user = (pairs.groupBy("user_id")
                .agg(F.sum(_once("w_ids")).alias("n_ids"),
                     F.sum(_once("w_rated")).alias("n_rated"),
                     F.sum(_once("w_sum")).alias("s_stars"),
                     F.count_distinct("city").alias("cities_reviewed"),
                     F.count_if(F.col("matched") & F.col("first_city")).alias("businesses_reviewed")))
    k = F.col("u_copies")
    out = (groups.join(per_user, "user_id", "left")
           .select("user_id", "name", "review_count",
                   F.col("average_stars").alias("avg_rating"),
                   F.col("useful").alias("useful_votes"),
                   F.col("funny").alias("funny_votes"),
                   F.col("cool").alias("cool_votes"),
                   "fans", "elite",
                   F.coalesce(k * F.col("n_ids"), F.lit(0)).cast("long").alias("reviews_in_dataset"),
                   X.weighted_mean("s_stars", "n_rated").alias("avg_rating_given"),
                   F.coalesce("cities_reviewed", F.lit(0)).cast("long").alias("cities_reviewed"),
                   F.coalesce("businesses_reviewed", F.lit(0)).cast("long").alias("businesses_reviewed"))
           .orderBy(X.desc_nulls_first("review_count"), X.desc_nulls_first("avg_rating"),
                    X.asc_nulls_last("user_id"), X.asc_nulls_last("name"),
                    X.asc_nulls_last("useful_votes"), X.asc_nulls_last("funny_votes"),
                    X.asc_nulls_last("cool_votes"), X.asc_nulls_last("fans"),
                    X.asc_nulls_last("elite")))
    return out.limit(limit) if limit else out


def user_segment_labels(users: DataFrame) -> DataFrame:
    """Elite status and activity category of every users row."""
    return users.select("user_id", "review_count", "elite",
                        X.elite_status("elite").alias("elite_status"),
                        X.user_category("review_count").alias("user_category"))


def compliment_labels(users: DataFrame) -> DataFrame:
    """Total compliments and first compliment kind of every users row."""
    return users.select("user_id",
                        X.total_compliments().alias("total_compliments"),
                        X.primary_compliment_type().alias("primary_compliment_type"))


def user_activity_labels(users: DataFrame, review: DataFrame,
                         user_stats: DataFrame | None = None) -> DataFrame:
    """Observed activity level and star sentiment of every user with reviews."""
    copies = (users.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("u_copies")))
    stats = user_stats if user_stats is not None else review_stats_by_user(review)
    mean = X.weighted_mean("r_sum", "r_rated")
    return (copies.join(stats, "user_id", "inner")
            .select("user_id",
                    (F.col("u_copies") * F.col("r_ids")).alias("observed_reviews"),
                    mean.alias("mean_stars"))
            .select("user_id", "observed_reviews",
                    X.interaction_type("observed_reviews").alias("interaction_type"),
                    "mean_stars",
                    X.sentiment("mean_stars").alias("sentiment")))
