"""Salted joins return exactly the rows of a plain join, however the hot keys are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.joins import hot_keys, skew_join


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows: key 'hot' holds 60% of 20,000 fact rows; a NULL key and a
    # key missing from the dimension are included, and 'hot' has two dimension rows.
    fact = spark.range(20000).select(
        F.when(F.col("id") % 10 < 6, F.lit("hot"))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 300).cast("string"))).alias("k"), "id")
    dim = spark.createDataFrame([("hot", 1), ("hot", 2)] + [(f"k{i}", i) for i in range(299)], "k string, v int")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 500])
def test_salted_join_equals_plain_join(tables, how, rows_per_bucket):
    fact, dim = tables
    got = skew_join(fact, dim, "k", how=how, rows_per_bucket=rows_per_bucket).select("k", "id", "v")
    want = fact.join(dim, "k", how).select("k", "id", "v")
    key = lambda r: (r[0] is None, r[0] or "", r[1], r[2] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_hot_keys_are_bounded_and_counted(tables):
    fact, _ = tables
    hot = {r["k"]: r["_n"] for r in hot_keys(fact, "k", min_share=0.01).collect()}
    assert hot == {"hot": 12000}
    assert len(hot_keys(fact, "k", min_share=0.001).collect()) <= 1000
