"""The end-to-end pipeline: deliveries -> review table -> marts -> audit.

``build_review_marts`` computes the eleven marts from business, review and
users. The per-business and per-user review aggregates that several marts
share are computed once and checkpointed, so the review table is scanned
once for them; every mart is then written as its own Parquet table and read
back for the audit.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import functions as X
from ..operators import business as B
from ..operators import rollups as D
from ..operators import users as U
from ..operators.joins import hot_keys
from ..schemas import MART_NAMES
from ..sources import ingest
from ..sources.tables import read_table, table_path
from ..session import checkpointed

log = logging.getLogger(__name__)

# Row order of each mart as (column, direction), re-applied whenever a
# written mart is read back; 'tier' orders rating tiers best first.
MART_ORDER = {
    "top_businesses_all_cities": [("avg_review_rating", "desc_nulls_first"), ("total_reviews", "desc"),
                                  ("business_id", "asc"), ("name", "asc"), ("city", "asc")],
    "city_comparison_enhanced": [("total_reviews", "desc"), ("city", "asc")],
    "category_analysis": [("total_reviews", "desc"), ("avg_review_rating", "desc_nulls_first"),
                          ("city", "asc"), ("primary_category", "asc")],
    "top_performing_cities": [("avg_business_rating", "desc_nulls_first"), ("total_reviews", "desc"),
                              ("city", "asc")],
    "rating_tiers_analysis": [("city", "asc"), ("rating_tier", "tier")],
    "user_engagement": [("review_count", "desc"), ("avg_rating", "desc_nulls_first"), ("user_id", "asc")],
    "user_business_interactions": [("total_reviews_written", "desc"),
                                   ("avg_review_rating_given", "desc_nulls_first"), ("user_id", "asc")],
    "user_sentiment": [("total_reviews", "desc"), ("avg_rating_given", "desc_nulls_first"),
                       ("user_id", "asc")],
    "user_compliments": [("total_compliments", "desc"), ("review_count", "desc_nulls_first"),
                         ("user_id", "asc")],
    "user_activity_timeline": [("reviews_in_dataset", "desc"), ("avg_rating_in_dataset", "desc_nulls_first"),
                               ("user_id", "asc")],
    "elite_users": [("review_count", "desc_nulls_first"), ("avg_rating", "desc_nulls_first"),
                    ("user_id", "asc")],
}


def mart_order(name: str) -> list:
    """Sort columns of a mart; ascending keys put NULLs last."""
    cols = []
    for column, direction in MART_ORDER.get(name, []):
        if direction == "tier":
            cols.append(X.rating_tier_rank(column))
        elif direction == "asc":
            cols.append(X.asc_nulls_last(column))
        elif direction == "desc_nulls_first":
            cols.append(X.desc_nulls_first(column))
        else:
            cols.append(F.col(column).desc())
    return cols


AUDIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


class MissingInputError(FileNotFoundError):
    """An input table the marts need does not exist."""


def compute_marts(business: DataFrame, review: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The eleven marts at their default parameters, sharing review aggregates.

    Reviews are reduced once to (user_id, business_id) pairs and once per
    user; both are checkpointed. The per-business sums of the five business
    marts roll up from the pairs, and the pairs joined to the business
    summary serve both pair-based user marts, so the review table is
    shuffled twice for all eleven marts.
    """
    # The two review passes are independent; run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        pairs_job = pool.submit(lambda: U.review_pairs(review, keep_null_users=True).transform(checkpointed))
        user_job = pool.submit(lambda: U.review_stats_by_user(review).transform(checkpointed))
        pairs, by_user = pairs_job.result(), user_job.result()
    by_business = U.business_stats_from_pairs(pairs).transform(checkpointed)
    hot = hot_keys(pairs, "business_id").transform(checkpointed)
    joined = U.pairs_with_business(pairs.where(F.col("user_id").isNotNull()),
                                   U.business_summary(business), how="left", hot=hot)
    return {
        "top_businesses_all_cities": B.top_businesses_all_cities(business, review, review_stats=by_business),
        "city_comparison_enhanced": B.city_comparison_enhanced(business, review, review_stats=by_business),
        "category_analysis": B.category_analysis(business, review, review_stats=by_business),
        "top_performing_cities": B.top_performing_cities(business, review, review_stats=by_business),
        "rating_tiers_analysis": B.rating_tiers_analysis(business, review, review_stats=by_business),
        "user_engagement": U.user_engagement(users),
        "user_business_interactions": U.user_business_interactions(users, review, business, pairs=joined),
        "user_sentiment": U.user_sentiment(users, review, user_stats=by_user),
        "user_compliments": U.user_compliments(users),
        "user_activity_timeline": U.user_activity_timeline(users, review, user_stats=by_user),
        "elite_users": U.elite_users(users, review, business, pairs=joined),
    }


def write_marts(marts: dict[str, DataFrame], out_dir: str, parallel_writes: int = 4) -> list[str]:
    """Write each mart as a Parquet table under its name, replacing earlier output.

    The marts are independent, so up to ``parallel_writes`` write jobs run at
    once; Spark schedules their tasks side by side on the cluster. A mart that
    fails is logged and does not stop the others. Returns the names of those
    that failed; what an earlier run wrote for them is out of date.
    """
    def write(name: str) -> bool:
        try:
            marts[name].write.mode("overwrite").parquet(os.path.join(out_dir, name))
            return True
        except Exception:
            log.exception("mart %s could not be written", name)
            return False

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        return [name for name, done in zip(marts, pool.map(write, marts)) if not done]


def read_mart(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A written mart, in its own row order."""
    df = spark.read.parquet(os.path.join(out_dir, name))
    order = mart_order(name)
    return df.orderBy(*order) if order else df


def load_marts(spark: SparkSession, out_dir: str, names=MART_NAMES) -> dict[str, DataFrame]:
    """Every written mart that can be read; missing or unreadable ones are skipped with a warning."""
    marts = {}
    for name in names:
        try:
            # A damaged file shows only when its rows are read; marts are small.
            spark.read.parquet(os.path.join(out_dir, name)).write.format("noop").mode("overwrite").save()
            marts[name] = read_mart(spark, out_dir, name)
        except (PySparkException, Py4JJavaError) as exc:
            log.warning("mart %s skipped: %s", name, str(exc).splitlines()[0])
    return marts


def audit_marts(spark: SparkSession, out_dir: str, names=MART_NAMES, failed=()) -> DataFrame:
    """One row per expected mart: rows read back and 'ok', or NULL and 'missing'.

    Marts in ``failed`` count as missing, whatever an earlier run has left.
    """
    loaded = load_marts(spark, out_dir, [name for name in names if name not in failed])
    parts = []
    for name in names:
        if name in loaded:
            parts.append(loaded[name].agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), "rows", F.lit("ok").alias("status")))
        else:
            parts.append(spark.createDataFrame([(name, None, "missing")], AUDIT_SCHEMA))
    audit = parts[0]
    for p in parts[1:]:
        audit = audit.unionByName(p)
    return audit


def audit_status(audit: DataFrame) -> str:
    """'success' when every table is 'ok', else 'partial_success'."""
    missing = audit.where(F.col("status") != "ok").limit(1).count()
    return "partial_success" if missing else "success"


def require_inputs(tables_dir: str, names=("business", "review", "users")) -> None:
    for name in names:
        path = table_path(tables_dir, name)
        if "://" not in path and not os.path.exists(path):
            raise MissingInputError(f"input table {name} not found at {path}")


def build_review_marts(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute, write and audit the eleven marts; returns the audit.

    Fails when business, review or users is missing; a mart that cannot be
    read back is reported 'missing' and the run is logged as partial_success.
    """
    require_inputs(tables_dir)
    tables = {n: read_table(spark, table_path(tables_dir, n)) for n in ("business", "review", "users")}
    return build_marts_from(spark, tables["business"], tables["review"], tables["users"], out_dir)


def build_marts_from(spark: SparkSession, business: DataFrame, review: DataFrame, users: DataFrame,
                     out_dir: str) -> DataFrame:
    """Compute, write and audit the eleven marts from given input frames."""
    failed = write_marts(compute_marts(business, review, users), out_dir)
    audit = audit_marts(spark, out_dir, failed=failed).transform(checkpointed)
    status = audit_status(audit)
    if status != "success":
        log.warning("mart build finished with %s", status)
    return audit


def marts_overview(spark: SparkSession, out_dir: str) -> DataFrame:
    """Dashboard headline counts from the written marts; missing marts count NULL."""
    marts = load_marts(spark, out_dir, ["top_businesses_all_cities", "city_comparison_enhanced",
                                        "user_engagement", "elite_users"])
    if not marts:
        schema = "top_businesses BIGINT, cities_analyzed BIGINT, active_users BIGINT, elite_users BIGINT"
        return spark.createDataFrame([(None, None, None, None)], schema)
    return D.overview_kpis(marts.get("top_businesses_all_cities"), marts.get("city_comparison_enhanced"),
                           marts.get("user_engagement"), marts.get("elite_users"))


def audit_inputs(spark: SparkSession, tables_dir: str,
                 names=("business", "review", "users", "tip", "raw_lines")) -> DataFrame:
    """Row count of each input table; a missing one is reported 'missing'."""
    parts = []
    for name in names:
        path = table_path(tables_dir, name)
        try:
            df = read_table(spark, path)
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), "rows", F.lit("ok").alias("status")))
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, None, "missing")], AUDIT_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_all(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Ingest deliveries, merge them into the reviews, build and write all marts, audit everything.

    Steps: count the input tables; parse the delivered review lines into
    ``<out_dir>/deliveries`` with a quarantine table, reconciling valid plus
    quarantined lines against the lines read; merge the valid lines into
    the review table (latest version per review_id) as ``<out_dir>/review``,
    and new versions of businesses and users into ``<out_dir>/business`` and
    ``<out_dir>/users``; build the marts from the merged tables into
    ``<out_dir>/marts``. Returns one row per stage and table: stage
    ('input', 'ingest', 'marts'), table, rows and status.
    """
    from ..operators.merge import merge_profile_lines, merge_review_lines

    inputs = audit_inputs(spark, tables_dir).withColumn("stage", F.lit("input"))
    require_inputs(tables_dir)
    raw = read_table(spark, table_path(tables_dir, "raw_lines"))
    ingest_dir = os.path.join(out_dir, "deliveries")
    ingest.ingest_review_lines(spark, raw, ingest_dir)
    merged_path = os.path.join(out_dir, "review")
    merge_review_lines(read_table(spark, table_path(tables_dir, "review")), raw) \
        .write.mode("overwrite").parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    current = {}
    for entity, (name, key) in ingest.PROFILES.items():
        path = os.path.join(out_dir, name)
        merge_profile_lines(read_table(spark, table_path(tables_dir, name)), raw, entity, key).write.mode("overwrite").parquet(path)
        current[name] = spark.read.parquet(path)

    def count(path: str, name: str) -> DataFrame:
        return (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table"), "rows", F.lit("ok").alias("status")))

    ingested = (count(os.path.join(ingest_dir, "reviews"), "review_lines")
                .unionByName(count(os.path.join(ingest_dir, "quarantine"), "quarantine"))
                .unionByName(count(merged_path, "review_merged"))
                .unionByName(count(os.path.join(out_dir, "business"), "business_merged"))
                .unionByName(count(os.path.join(out_dir, "users"), "users_merged"))
                .withColumn("stage", F.lit("ingest")))
    marts = build_marts_from(spark, current["business"], merged, current["users"], os.path.join(out_dir, "marts")).withColumn("stage", F.lit("marts"))
    return (inputs.unionByName(ingested).unionByName(marts)
            .select("stage", "table", "rows", "status"))
