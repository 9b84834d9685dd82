"""Property tests: pre-aggregated marts equal a plain join followed by aggregation.

Hypothesis builds small made-up tables full of NULLs, repeated ids and exact
copies; every mart must match the same statistic computed the obvious way.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens import functions as X
from reviewlens.operators import business as B
from reviewlens.operators import users as U
from reviewlens.schemas import BUSINESS, REVIEW, USERS

IDS = st.sampled_from(["b1", "b2", "b3", "b4", None])
USER_IDS = st.sampled_from(["u1", "u2", "u3", None])
CITIES = st.sampled_from(["A", "a", "A ", "", None])
STARS = st.sampled_from([None, 1.0, 2.5, 3.5, 4.0, 4.5, 5.0])
CATS = st.sampled_from([None, "", " ", "Food, Bar", ",X", "Bar"])

business_rows = st.lists(st.tuples(IDS, CITIES, STARS, st.sampled_from([None, 5, 50]), CATS), max_size=8)
review_rows = st.lists(st.tuples(st.sampled_from(["r1", "r2", None]), USER_IDS, IDS,
                                 st.sampled_from([None, 1.0, 3.0, 4.0, 5.0]),
                                 st.sampled_from([None, 2019, 2021])), max_size=14)
user_rows = st.lists(st.tuples(USER_IDS, st.sampled_from(["Sam", "Lee"]), st.sampled_from([None, 5, 60]),
                               st.sampled_from([None, "", "2020"])), max_size=5)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def make_tables(spark, bs, rs, us):
    import datetime as dt
    b = spark.createDataFrame([(i, "n", None, c, None, None, None, None, s, rc, None, None, cat, None)
                               for i, c, s, rc, cat in bs], BUSINESS)
    r = spark.createDataFrame([(rid, uid, bid, s, None, None, None, None,
                                dt.datetime(y, 6, 1) if y else None) for rid, uid, bid, s, y in rs], REVIEW)
    u = spark.createDataFrame([(uid, name, rc, "2015-01-01 00:00:00", 1, 2, 3, 4, elite, None, 3.5,
                                *([0] * 11)) for uid, name, rc, elite in us], USERS)
    return b, r, u


def rows_equal(a, b):
    def norm(rows):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows),
                      key=lambda t: tuple((x is None, str(x)) for x in t))
    ga, gb = norm(a.collect()), norm(b.collect())
    assert len(ga) == len(gb), (ga, gb)
    for x, y in zip(ga, gb):
        for p, q in zip(x, y):
            if isinstance(p, float) or isinstance(q, float):
                assert (p is None and q is None) or math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert p == q, (x, y)


@SETTINGS
@given(bs=business_rows, rs=review_rows)
def test_city_marts_equal_plain_join(spark, bs, rs):
    b, r, _ = make_tables(spark, bs, rs, [])
    joined = b.alias("b").join(r.alias("r"), F.col("b.business_id") == F.col("r.business_id"))
    plain = (joined.groupBy(F.col("b.city").alias("city"))
             .agg(F.count_distinct("b.business_id").alias("total_businesses"),
                  F.count("r.review_id").alias("total_reviews"),
                  F.avg("b.stars").alias("avg_business_rating"),
                  F.avg("r.stars").alias("avg_review_rating"),
                  F.avg(F.col("b.review_count").cast("double")).alias("avg_review_count_per_business"),
                  F.stddev_samp("b.stars").alias("business_rating_stddev"),
                  F.stddev_samp("r.stars").alias("review_rating_stddev"),
                  F.count_distinct(F.when(F.col("b.stars") >= 4.5, F.col("b.business_id"))).alias("e"),
                  F.count_distinct(F.when(F.col("b.stars") >= 4.0, F.col("b.business_id"))).alias("v"),
                  F.count_distinct(F.when(F.col("b.stars") >= 3.5, F.col("b.business_id"))).alias("g")))
    ours = B.city_comparison_enhanced(b, r, min_reviews=0, limit=None)
    rows_equal(ours, plain)


@SETTINGS
@given(bs=business_rows, rs=review_rows)
def test_top_businesses_equal_plain_join(spark, bs, rs):
    b, r, _ = make_tables(spark, bs, rs, [])
    keys = ["business_id", "name", "city", "stars", "review_count", "categories"]
    joined = b.join(r.select("business_id", F.col("review_id"), F.col("stars").alias("r_stars")), "business_id")
    plain = (joined.groupBy(*keys)
             .agg(F.count("review_id").alias("total_reviews"), F.avg("r_stars").alias("avg"),
                  F.min("r_stars").alias("mn"), F.max("r_stars").alias("mx"),
                  F.stddev_samp("r_stars").alias("sd"))
             .select("business_id", "name", "city", "stars", "review_count", "total_reviews", "avg", "mn", "mx",
                     "sd", X.rating_category("avg"), X.primary_category("categories")))
    ours = B.top_businesses_all_cities(b, r, min_stars=0.0, review_count_over=-1, min_reviews=0, limit=None)
    rows_equal(ours, plain.where(F.col("stars") >= 0).where(F.col("review_count") > -1))


@SETTINGS
@given(bs=business_rows, rs=review_rows, us=user_rows)
def test_user_marts_equal_plain_join(spark, bs, rs, us):
    b, r, u = make_tables(spark, bs, rs, us)
    ub = (u.where(F.col("review_count") > 0).alias("u")
          .join(r.alias("r"), F.col("u.user_id") == F.col("r.user_id"))
          .join(b.alias("b"), F.col("r.business_id") == F.col("b.business_id")))
    plain = (ub.groupBy(F.col("u.user_id"), F.col("u.name"), F.col("u.average_stars"))
             .agg(F.count("r.review_id").alias("n"), F.count_distinct("r.business_id").alias("nb"),
                  F.avg("r.stars").alias("a"), F.avg("b.stars").alias("ab"),
                  F.count_distinct("b.city").alias("c"), F.min("r.date").alias("f"), F.max("r.date").alias("l")))
    ours = (U.user_business_interactions(u, r, b, review_count_over=0, limit=None)
            .select("user_id", "user_name", "user_avg_rating", "total_reviews_written",
                    "unique_businesses_reviewed", "avg_review_rating_given", "avg_business_rating_reviewed",
                    "cities_reviewed", "first_review_date", "last_review_date"))
    rows_equal(ours, plain)

    elite_plain = (u.where(X.is_filled("elite")).alias("u")
                   .join(r.alias("r"), F.col("u.user_id") == F.col("r.user_id"), "left")
                   .join(b.alias("b"), F.col("r.business_id") == F.col("b.business_id"), "left")
                   .groupBy("u.user_id", "u.name", "u.review_count", "u.average_stars", "u.useful", "u.funny",
                            "u.cool", "u.fans", "u.elite")
                   .agg(F.count("r.review_id").alias("n"), F.avg("r.stars").alias("a"),
                        F.count_distinct("b.city").alias("c"), F.count_distinct("b.business_id").alias("nb")))
    rows_equal(U.elite_users(u, r, b, limit=None), elite_plain)


@pytest.mark.parametrize("stars", [[5.0, 3.0, 3.0], [4.0], [None, 2.0, 2.0, 2.0]])
def test_sample_stddev_matches_spark(spark, stars):
    df = spark.createDataFrame([(s,) for s in stars], "x double")
    got = df.agg(X.sample_stddev(F.count("x"), F.sum("x"), F.sum(F.col("x") * F.col("x"))).alias("a"),
                 F.stddev_samp("x").alias("b")).first()
    assert (got["a"] is None and got["b"] is None) or math.isclose(got["a"], got["b"], abs_tol=1e-12)
