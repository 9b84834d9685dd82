"""Physical-plan properties the queries rely on to scale.

Scans read only the columns they use and push filters into Parquet, top-k
queries use a bounded TakeOrderedAndProject, no relational query evaluates
Python per row, and skewed joins salt their hot keys.
"""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from reviewlens.operators import sql as statements
from reviewlens.plans import jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def review_read_schemas(plan: str) -> list[str]:
    return [m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "review_id" in m or "user_id" in m]


def test_top_businesses_prunes_and_pushes_down(spark, sf001):
    plan = plan_of(jobs.top_businesses_all_cities(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(stars,3.5)" in plan and "GreaterThan(review_count,10)" in plan
    review_scans = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "review_id" in s]
    assert review_scans == ["struct<review_id:string,business_id:string,stars:double>"]


@pytest.mark.parametrize("name", statements.names())
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_review_text_is_never_read_by_the_marts(spark, sf001):
    for name in ["top_businesses_all_cities", "city_comparison_enhanced", "user_business_interactions",
                 "user_sentiment", "user_activity_timeline", "elite_users"]:
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan):
            assert "text:" not in schema, (name, schema)


def test_user_business_join_salts_hot_businesses(spark, sf001):
    plan = plan_of(jobs.user_business_interactions(spark, sf001))
    assert "xxhash64" in plan and "_salt" in plan


def test_marts_do_not_broadcast_unbounded_tables(spark, sf001):
    plan = plan_of(jobs.city_comparison_enhanced(spark, sf001))
    # No table that grows with the data carries a broadcast hint; broadcasts
    # come only from adaptive execution measuring actual sizes at run time.
    assert "BroadcastNestedLoopJoin" not in plan
