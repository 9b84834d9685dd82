"""Hand-computed cases on small tables built here, including odd rows.

The businesses, reviews and users below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens import functions as X
from reviewlens.operators import business as B
from reviewlens.operators import profiling as P
from reviewlens.operators import rollups as D
from reviewlens.operators import users as U
from reviewlens.schemas import BUSINESS, REVIEW, USERS


def _business(spark):
    rows = [
        ("b1", "Cafe", "A", 5.0, 11, "Food, Bar"),
        ("b2", "Deli", "A", 3.0, 10, " Food ,X"),
        ("b3", "Gym", "A", 4.5, 40, ""),
        ("b4", "Cafe", None, 3.5, 12, ",Bar"),
        ("b5", "Spa", "B", None, 20, None),
    ]
    full = [(i, n, None, c, None, None, None, None, s, rc, None, None, cat, None) for i, n, c, s, rc, cat in rows]
    return spark.createDataFrame(full, BUSINESS)


def _review(spark):
    t = dt.datetime
    rows = [
        ("r1", "u1", "b1", 5.0, t(2018, 1, 1)),
        ("r2", "u1", "b1", 4.0, t(2018, 12, 31, 23, 59, 59)),
        ("r3", "u2", "b1", 5.0, t(2019, 1, 1)),
        ("r4", "u1", "b2", 1.0, t(2020, 6, 1, 12)),
        ("r5", "u2", "b4", 3.0, t(2019, 3, 1, 8)),
        ("r6", "u1", "b9", 2.0, t(2020, 7, 1, 9)),
        ("r7", "u9", "b5", 4.0, t(2021, 1, 1)),
    ]
    return spark.createDataFrame([(a, b, c, s, None, None, None, None, d) for a, b, c, s, d in rows], REVIEW)


def _users(spark):
    def user(uid, name, rc, avg, elite, **comp):
        counters = [comp.get(k, 0) for k in ["hot", "more", "profile", "cute", "list", "note", "plain",
                                             "cool", "funny", "writer", "photos"]]
        return (uid, name, rc, "2015-01-01 00:00:00", 1, 2, 3, 4, elite, None, avg, *counters)
    rows = [user("u1", "Sam", 1000, 3.5, "2018,2019", hot=1, writer=99),
            user("u2", "Sam", 51, 4.0, "", plain=5),
            user("u3", "Lee", 50, 2.0, "2021", hot=7, note=None)]
    return spark.createDataFrame(rows, USERS)


@pytest.fixture(scope="module")
def tables(spark):
    return _business(spark), _review(spark), _users(spark)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_top_businesses(tables):
    b, r, _ = tables
    out = by(B.top_businesses_all_cities(b, r, min_reviews=1, review_count_over=10), "business_id")
    assert set(out) == {"b1", "b4"}
    assert out["b1"]["total_reviews"] == 3
    assert out["b1"]["avg_review_rating"] == pytest.approx(14 / 3)
    assert out["b1"]["rating_stddev"] == pytest.approx(0.5773502691896257)
    assert out["b1"]["rating_category"] == "Excellent" and out["b1"]["primary_category"] == "Food"
    assert out["b4"]["rating_stddev"] is None
    assert out["b4"]["rating_category"] == "Average" and out["b4"]["primary_category"] == ""


def test_city_comparison_is_review_weighted(tables):
    b, r, _ = tables
    a = by(B.city_comparison_enhanced(b, r, min_reviews=1), "city")["A"]
    assert (a["total_businesses"], a["total_reviews"]) == (2, 4)
    assert a["avg_business_rating"] == pytest.approx(4.5)
    assert a["business_rating_stddev"] == pytest.approx(1.0)
    assert a["avg_review_rating"] == pytest.approx(3.75)
    assert a["avg_review_count_per_business"] == pytest.approx(10.75)
    assert (a["excellent_businesses"], a["very_good_businesses"], a["good_businesses"]) == (1, 1, 1)


def test_category_analysis(tables):
    b, r, _ = tables
    rows = {(x["city"], x["primary_category"]): x for x in B.category_analysis(b, r, min_reviews=1).collect()}
    assert rows[("A", "Food")]["business_count"] == 2 and rows[("A", "Food")]["total_reviews"] == 4
    assert rows[(None, "")]["business_count"] == 1
    assert all(k[1] != "Unknown" for k in rows)


def test_top_performing_cities_order(tables):
    b, r, _ = tables
    rows = B.top_performing_cities(b, r, min_reviews=1).collect()
    assert [x["city"] for x in rows] == ["B", "A", None]
    assert rows[1]["high_rated_percentage"] == 50.0


def test_rating_tiers(tables):
    b, r, _ = tables
    rows = B.rating_tiers_analysis(b, r, min_reviews=1).collect()
    assert len(rows) == 4
    assert [x["city"] for x in rows][-1] is None
    assert {x["rating_tier"] for x in rows if x["city"] == "B"} == {"Below Average (<3.0)"}


def test_user_marts(tables):
    b, r, u = tables
    eng = by(U.user_engagement(u), "user_id")
    assert set(eng) == {"u1", "u2"}
    assert (eng["u1"]["elite_status"], eng["u1"]["user_category"]) == ("Elite", "Power User")
    assert (eng["u2"]["elite_status"], eng["u2"]["user_category"]) == ("Regular", "Occasional User")
    inter = by(U.user_business_interactions(u, r, b), "user_id")
    assert (inter["u1"]["total_reviews_written"], inter["u1"]["unique_businesses_reviewed"],
            inter["u1"]["cities_reviewed"]) == (3, 2, 1)
    assert (inter["u2"]["total_reviews_written"], inter["u2"]["unique_businesses_reviewed"],
            inter["u2"]["cities_reviewed"]) == (2, 2, 1)
    sent = by(U.user_sentiment(u, r), "user_id")
    assert sent["u1"]["total_reviews"] == 4
    assert (sent["u1"]["positive_review_percentage"], sent["u1"]["negative_review_percentage"]) == (50.0, 50.0)
    assert sent["u1"]["sentiment"] == "Neutral" and sent["u2"]["sentiment"] == "Positive"
    comp = by(U.user_compliments(u), "user_id")
    assert set(comp) == {"u1", "u2"}
    assert (comp["u1"]["total_compliments"], comp["u1"]["primary_compliment_type"]) == (100, "Hot")
    assert (comp["u2"]["total_compliments"], comp["u2"]["primary_compliment_type"]) == (5, "Other")
    tl = by(U.user_activity_timeline(u, r), "user_id")
    assert (tl["u1"]["active_years"], tl["u1"]["review_count"], tl["u1"]["user_total_reviews"]) == (2, 4, 1000)
    el = by(U.elite_users(u, r, b), "user_id")
    assert (el["u1"]["reviews_in_dataset"], el["u1"]["businesses_reviewed"], el["u1"]["cities_reviewed"]) == (4, 2, 1)
    assert (el["u3"]["reviews_in_dataset"], el["u3"]["cities_reviewed"]) == (0, 0)
    assert el["u3"]["avg_rating_given"] is None
    names = D.top_complimented_names(U.user_compliments(u)).collect()
    assert [(x["user_name"], x["compliment_count"]) for x in names] == [("Sam", 105)]


def test_repeated_business_rows_repeat_reviews(spark, tables):
    b, r, _ = tables
    doubled = b.unionByName(b.where(F.col("business_id") == "b1"))
    out = by(B.top_businesses_all_cities(doubled, r, min_reviews=1), "business_id")
    assert out["b1"]["total_reviews"] == 6
    assert out["b1"]["avg_review_rating"] == pytest.approx(14 / 3)
    a = by(B.city_comparison_enhanced(doubled, r, min_reviews=1), "city")["A"]
    assert a["total_reviews"] == 7 and a["total_businesses"] == 2


def test_expressions_thresholds(spark):
    df = spark.createDataFrame([(x,) for x in [None, 1.99, 2.0, 3.0, 3.49, 3.5, 4.0, 4.49, 4.5, 5.0]], "x double")
    got = df.select("x", X.rating_category("x").alias("c"), X.rating_tier("x").alias("t"),
                    X.sentiment("x").alias("s")).collect()
    labels = {r["x"]: (r["c"], r["t"], r["s"]) for r in got}
    assert labels[None] == ("Average", "Below Average (<3.0)", "Neutral")
    assert labels[2.0][2] == "Negative" and labels[1.99][2] == "Negative"
    assert labels[3.5] == ("Good", "Good (3.5-3.9)", "Neutral")
    assert labels[3.49][0] == "Average" and labels[3.49][1] == "Average (3.0-3.4)"
    assert labels[4.0] == ("Very Good", "Very Good (4.0-4.4)", "Positive")
    assert labels[4.5][:2] == ("Excellent", "Excellent (4.5+)")
    counts = spark.createDataFrame([(x,) for x in [None, 49, 50, 99, 100, 499, 500, 999, 1000]], "n long")
    got = {r["n"]: (r["u"], r["i"]) for r in counts.select(
        "n", X.user_category("n").alias("u"), X.interaction_type("n").alias("i")).collect()}
    assert got[None] == ("Occasional User", "Low Activity")
    assert got[50] == ("Occasional User", "Medium Activity") and got[49][1] == "Low Activity"
    assert got[100] == ("Regular User", "High Activity")
    assert got[500][0] == "Active User" and got[1000][0] == "Power User" and got[999][0] == "Active User"
    cats = spark.createDataFrame([(c,) for c in [None, "", " ", ",X", " Food ,X", "Books, Mags"]], "c string")
    got = [r[0] for r in cats.select(X.primary_category("c")).collect()]
    assert got == ["Unknown", "Unknown", "", "", "Food", "Books"]
    elite = spark.createDataFrame([(c,) for c in [None, "", " ", "2020"]], "e string")
    assert [r[0] for r in elite.select(X.elite_status("e")).collect()] == ["Regular", "Regular", "Elite", "Elite"]


def test_rounding_scales_before_rounding(spark):
    df = spark.createDataFrame([(41.0, 40.0), (1.0, 3.0), (2.0, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(X.round_half_away(F.try_divide("a", "b"), 2)).collect()]
    assert got[0] == 1.02 and got[1] == 0.33
    pct = [r[0] for r in df.select(X.percentage("a", "b")).collect()]
    assert pct[2] is None


def test_histogram_and_describe(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    d = P.describe_numeric(df).collect()[0]
    assert (d["count"], d["p25"], d["p50"], d["p75"]) == (4, 1.75, 2.5, 3.25)
    h = P.histogram(df, "v", 3).collect()
    assert sum(r["count"] for r in h) == 4 and h[-1]["bin"] == 3
    const = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    h = P.histogram(const, "v", 20).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in h] == [(1, 7.0, 7.0, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    d = P.describe_numeric(empty).collect()[0]
    assert d["count"] == 0 and d["mean"] is None and d["p50"] is None


def test_shares_sum_to_one(tables):
    _, _, u = tables
    shares = D.user_category_shares(U.user_engagement(u)).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)


def test_business_details_sorts(tables):
    b, r, _ = tables
    top = B.top_businesses_all_cities(b, r, min_reviews=1)
    names = [x["name"] for x in D.business_details(top, "name").collect()]
    assert names == sorted(names)
    with pytest.raises(ValueError):
        D.business_details(top, "nope")


def test_sizing_conf_scales_with_input():
    from reviewlens.session import sizing_conf

    small = sizing_conf(10 * 2**20)
    big = sizing_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert sizing_conf(2**40)["spark.sql.shuffle.partitions"] == "4096"


def test_correlations_of_constant_and_missing_values(spark):
    from reviewlens.operators.profiling import correlations

    rows = spark.createDataFrame([(1, 2.0, 5, None), (2, 4.0, 5, None), (3, None, 5, 1), (4, 1.0, 5, None)], "a int, b double, same int, rare int")
    found = {(r.metric, r.other_metric): (r.rows, r.correlation) for r in correlations(rows, rows.columns).collect()}
    assert len(found) == 16
    assert found["a", "b"] == found["b", "a"] and found["a", "b"][0] == 3
    assert abs(found["a", "b"][1] + 0.5) < 1e-9  # covariance -7/9, both variances 14/9
    assert found["a", "same"] == (4, None) and found["a", "rare"] == (1, None) and found["b", "rare"] == (0, None)
    assert {r.rows for r in correlations(rows.limit(0), ["a", "b"]).collect()} == {0}
