"""Every mart, label and roll-up job equals its plain-SQL statement.

The DataFrame operators aggregate reviews before joining; the statements are
written as plain joins, so agreement checks the weighting algebra too.
"""

from __future__ import annotations

import pytest

from reviewlens.operators import sql as statements
from reviewlens.plans import jobs

from .compare import assert_same_rows, duckdb_views

NAMES = statements.names()


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_views(sf001)


@pytest.mark.parametrize("name", ["user_engagement", "rating_tiers_analysis"])
def test_job_order_matches_statement(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, con, statements.statement(name), ordered=True)


ODD_CHECKED = ["category_analysis", "rating_tiers_analysis", "user_sentiment", "user_compliments",
               "review_quality_report", "business_activity_summary", "monthly_review_volume_by_city",
               "user_friend_reach", "reviewer_retention_cohorts", "tip_activity_by_month", "telling_words_by_category", "nearby_competition", "user_engagement_correlations"]


@pytest.fixture(scope="module")
def odd_dir():
    from .conftest import data_dir

    return data_dir("odd")
