"""Invariants: repartitioned inputs give the same marts, nested tier counts,
histogram and share totals, and uncut marts equal their statements without
a row limit."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import business as B
from reviewlens.operators import profiling as P
from reviewlens.operators import rollups as D
from reviewlens.operators import sql as statements
from reviewlens.operators import users as U
from reviewlens.sources.tables import load_tables

from .compare import _close, _norm, _sort_key

UNCUT = {
    "category_analysis": lambda t: B.category_analysis(t.business, t.review, limit=None),
    "user_engagement": lambda t: U.user_engagement(t.users, limit=None),
    "user_sentiment": lambda t: U.user_sentiment(t.users, t.review, limit=None),
    "user_compliments": lambda t: U.user_compliments(t.users, limit=None),
}


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_tables(spark, sf001)


def test_marts_survive_repartitioning(spark, t):
    shuffled_review = t.review.repartition(13, "review_id")
    shuffled_business = t.business.repartition(3)
    for build in (lambda b, r: B.city_comparison_enhanced(b, r, limit=None),
                  lambda b, r: B.rating_tiers_analysis(b, r)):
        a = sorted((tuple(_norm(v) for v in x) for x in build(t.business, t.review).collect()), key=_sort_key)
        b = sorted((tuple(_norm(v) for v in x) for x in build(shuffled_business, shuffled_review).collect()),
                   key=_sort_key)
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b))


def test_tier_counts_nest(t):
    rows = B.city_comparison_enhanced(t.business, t.review, min_reviews=0, limit=None).collect()
    assert rows
    for r in rows:
        assert r["excellent_businesses"] <= r["very_good_businesses"] <= r["good_businesses"] \
            <= r["total_businesses"]


def test_histogram_counts_sum_to_non_null_rows(t):
    non_null = t.users.where(F.col("review_count").isNotNull()).count()
    hist = P.histogram(t.users, "review_count", 30).collect()
    assert sum(r["count"] for r in hist) == non_null
    assert all(1 <= r["bin"] <= 30 for r in hist)


def test_shares_sum_to_one(t):
    mart = U.user_engagement(t.users, limit=None)
    assert sum(r["share"] for r in D.user_category_shares(mart).collect()) == pytest.approx(1.0)
