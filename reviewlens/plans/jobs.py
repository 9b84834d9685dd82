"""One job per named query: read the tables of a folder, run the operator.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Jobs that
write tables put them in a fresh folder under ``spark.checkpoint.dir`` and
return what they read back. Roll-up jobs rebuild the mart they summarise at
its default parameters, in the same plan.
"""

from __future__ import annotations

import contextlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..operators import business as B
from ..operators import copies as C
from ..operators import friends as FR
from ..operators import models as M
from ..operators import nearby as N
from ..operators import profiling as P
from ..operators import quality as Q
from ..operators import rollups as D
from ..operators import sketches as S
from ..operators import trends as TR
from ..operators import users as U
from ..operators import words as W
from ..session import checkpoint_root, checkpointed, work_dir
from ..sources import convert, ingest
from ..sources.tables import SizedTables, table_path
from ..streaming import jobs as streams
from . import pipeline


def _tables(spark: SparkSession, tables_dir: str) -> SizedTables:
    """The input tables; the session's partitions are sized to those that the job asks for."""
    return SizedTables(spark, tables_dir)


def _size_for(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Size the session's partitions for a job that reads these tables by itself, if they exist."""
    tables = SizedTables(spark, tables_dir)
    for name in names:
        with contextlib.suppress(AnalysisException):  # the job reports missing tables
            tables.read(name)


# Marts and labels -----------------------------------------------------------

def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return P.table_counts(t.business, t.review, t.users)


def business_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.business_sample(_tables(spark, tables_dir).business)


def top_cities_by_business_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_cities_by_business_count(_tables(spark, tables_dir).business)


def top_businesses_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return B.top_businesses_all_cities(t.business, t.review)


def city_comparison_enhanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return B.city_comparison_enhanced(t.business, t.review)


def category_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return B.category_analysis(t.business, t.review)


def top_performing_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return B.top_performing_cities(t.business, t.review)


def rating_tiers_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return B.rating_tiers_analysis(t.business, t.review)


def business_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return B.business_labels(t.business, t.review)


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_engagement(_tables(spark, tables_dir).users)


def user_business_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.user_business_interactions(t.users, t.review, t.business)


def user_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.user_sentiment(t.users, t.review)


def user_compliments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_compliments(_tables(spark, tables_dir).users)


def user_activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.user_activity_timeline(t.users, t.review)


def elite_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.elite_users(t.users, t.review, t.business)


def user_segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_segment_labels(_tables(spark, tables_dir).users)


def compliment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.compliment_labels(_tables(spark, tables_dir).users)


def user_activity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return U.user_activity_labels(t.users, t.review)


# Exploration ----------------------------------------------------------------

def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.preview(_tables(spark, tables_dir).business,
                     ["business_id", "name", "city", "stars", "review_count"], 5)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(_tables(spark, tables_dir).business)


def review_count_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.review_count_by_name(_tables(spark, tables_dir).business)


def stars_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stars_distribution(_tables(spark, tables_dir).business)


# Dashboard roll-ups -----------------------------------------------------------

def _top_businesses(spark, tables_dir):
    return top_businesses_all_cities(spark, tables_dir)


def _filtered(spark, tables_dir):
    return D.filter_businesses(_top_businesses(spark, tables_dir))


def city_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.city_review_volume(city_comparison_enhanced(spark, tables_dir))


def review_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.histogram(user_engagement(spark, tables_dir), "review_count", 20)


def top_rated_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_rated_businesses(_top_businesses(spark, tables_dir))


def rating_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rating_category_shares(_top_businesses(spark, tables_dir))


def rating_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rating_category_stats(_top_businesses(spark, tables_dir))


def best_rated_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.best_rated_cities(top_performing_cities(spark, tables_dir))


def most_reviewed_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.most_reviewed_cities(top_performing_cities(spark, tables_dir))


def top_categories_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_categories_by_reviews(category_analysis(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.filter_options(_top_businesses(spark, tables_dir))


def filter_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filtered(spark, tables_dir)


def business_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.business_kpis(_filtered(spark, tables_dir))


def reviews_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.reviews_vs_rating(_filtered(spark, tables_dir))


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.category_stats(_filtered(spark, tables_dir))


def top_categories_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_categories_by_count(category_stats(spark, tables_dir))


def top_categories_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_categories_by_rating(category_stats(spark, tables_dir))


def city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.city_stats(_filtered(spark, tables_dir))


def top_cities_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_cities_by_count(city_stats(spark, tables_dir))


def top_cities_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_cities_by_rating(city_stats(spark, tables_dir))


def business_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.business_details(_filtered(spark, tables_dir))


def user_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.user_kpis(user_engagement(spark, tables_dir), elite_users(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.most_active_users(user_engagement(spark, tables_dir))


def user_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.user_category_shares(user_engagement(spark, tables_dir))


def user_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.user_category_stats(user_engagement(spark, tables_dir))


def top_elite_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_elite_users(elite_users(spark, tables_dir))


def sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.sentiment_shares(user_sentiment(spark, tables_dir))


def sentiment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.sentiment_stats(user_sentiment(spark, tables_dir))


def interaction_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.interaction_type_counts(user_business_interactions(spark, tables_dir))


def interaction_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.interaction_type_stats(user_business_interactions(spark, tables_dir))


def activity_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.activity_over_time(user_activity_timeline(spark, tables_dir))


def compliment_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.compliment_type_shares(user_compliments(spark, tables_dir))


def top_complimented_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_complimented_names(user_compliments(spark, tables_dir))


# Quality, trends, sketches and models ----------------------------------------

def review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return Q.review_quality_report(t.review, t.business, t.users)


def user_rating_bias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return Q.user_rating_bias_report(t.users, t.review)


def monthly_review_volume_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return TR.monthly_review_volume_by_city(t.review, t.business)


def business_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.business_rating_trend(_tables(spark, tables_dir).review)


def business_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return TR.business_activity_summary(t.review, t.tip)


def approx_distinct_reviewers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return S.approx_distinct_reviewers_by_city(t.review, t.business)


def approx_user_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_user_quartiles(_tables(spark, tables_dir).users)


def heavy_hitter_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.heavy_hitter_businesses(_tables(spark, tables_dir).review)


def bias_adjusted_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return M.bias_adjusted_business_ratings(_tables(spark, tables_dir).review)


def review_star_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return M.review_star_prediction(_tables(spark, tables_dir).review)


def review_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return M.review_sentiment_classifier(_tables(spark, tables_dir).review)


# Deliveries -------------------------------------------------------------------

def ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review lines, written with a quarantine table under a fresh work folder."""
    raw = _tables(spark, tables_dir).raw_lines
    return ingest.ingest_review_lines(spark, raw, work_dir(spark, "ingest_review_lines"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing delivery lines, written to a quarantine table under a fresh work folder."""
    raw = _tables(spark, tables_dir).raw_lines
    written = ingest.write_quarantine(spark, raw, work_dir(spark, "quarantine_bad_lines"))
    return written.select("line_id", "file", "line_no", "entity", "reason")


# Pipeline ---------------------------------------------------------------------

def build_review_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the eleven marts written under a fresh work folder."""
    _size_for(spark, tables_dir, "business", "review", "users")
    return pipeline.build_review_marts(spark, tables_dir, work_dir(spark, "marts"))


def load_marts_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts read from freshly built marts."""
    _size_for(spark, tables_dir, "business", "review", "users")
    out_dir = work_dir(spark, "marts")
    pipeline.build_review_marts(spark, tables_dir, out_dir)
    return pipeline.marts_overview(spark, out_dir)


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, reconcile, build and audit everything under a fresh work folder."""
    _size_for(spark, tables_dir, "business", "review", "users", "tip", "raw_lines")
    return pipeline.refresh_all(spark, tables_dir, work_dir(spark, "refresh"))


def convert_review_chunked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part manifest of the review lines converted in 1,000-row chunks."""
    raw = _tables(spark, tables_dir).raw_lines
    return convert.convert_review_lines_chunked(spark, raw, work_dir(spark, "review_chunks"))


def convert_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three 1,000-row chunks of review lines, converted."""
    raw = _tables(spark, tables_dir).raw_lines
    return convert.convert_review_sample(spark, raw, work_dir(spark, "review_sample"))


def reconcile_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunked conversion of review lines, then source against converted row counts."""
    raw = _tables(spark, tables_dir).raw_lines
    dst = work_dir(spark, "review_chunks")
    convert.convert_review_lines_chunked(spark, raw, dst)
    return convert.reconcile_conversion(spark, raw, dst)


# Streams ----------------------------------------------------------------------

def stream_business_rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-business totals after streaming the whole review table once."""
    _size_for(spark, tables_dir, "review")
    return streams.stream_business_rating_totals(spark, table_path(tables_dir, "review"),
                                                 work_dir(spark, "stream_business_rating_totals"))


def stream_monthly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts after streaming every delivered line once."""
    _size_for(spark, tables_dir, "raw_lines")
    return streams.stream_monthly_review_counts(spark, table_path(tables_dir, "raw_lines"),
                                                work_dir(spark, "stream_monthly_review_counts"))


def stream_ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review table after streaming every delivered line once."""
    _size_for(spark, tables_dir, "raw_lines")
    return streams.stream_ingest_reviews(spark, table_path(tables_dir, "raw_lines"),
                                         work_dir(spark, "stream_ingest_reviews"))


def delivery_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per entity and validation outcome of the delivered JSON lines."""
    return ingest.validation_summary(_tables(spark, tables_dir).raw_lines)


# Networks, places and texts -----------------------------------------------------

def user_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's influence through friends lists."""
    return FR.user_influence(_tables(spark, tables_dir).users)


def user_friend_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends of every user, and those among them who wrote reviews."""
    t = _tables(spark, tables_dir)
    return FR.user_friend_reach(t.users, t.review)


def nearby_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rivals of every open business within 5 km."""
    t = _tables(spark, tables_dir)
    return N.nearby_competition(t.business, t.review)


def copied_review_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that different users posted with nearly the same text."""
    return C.copied_review_groups(_tables(spark, tables_dir).review)


def recommend_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten businesses for every reviewer."""
    return M.recommend_businesses(_tables(spark, tables_dir).review)


def business_sentiment_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reviews per city that read positive."""
    t = _tables(spark, tables_dir)
    return M.business_sentiment_by_city(t.review, t.business)


def telling_words_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of complaint and praise in each primary category."""
    t = _tables(spark, tables_dir)
    return W.telling_words_by_category(t.review, t.business)


def reviewer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers still active in the years after their first review."""
    return TR.reviewer_retention_cohorts(_tables(spark, tables_dir).review)


def tip_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tips per city."""
    t = _tables(spark, tables_dir)
    return TR.tip_activity_by_month(t.tip, t.business)


def dashboard_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of the top businesses, active users and elite users; each mart is computed once."""
    marts = [mart(spark, tables_dir).transform(checkpointed) for mart in (top_businesses_all_cities, user_engagement, elite_users)]
    return D.dashboard_histograms(*marts)


def user_engagement_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether busy reviewers also collect votes and fans, or rate differently: correlations of the users' metrics."""
    metrics = ["review_count", "average_stars", "useful", "funny", "cool", "fans"]
    return P.correlations(_tables(spark, tables_dir).users, metrics).withColumnRenamed("rows", "users")
