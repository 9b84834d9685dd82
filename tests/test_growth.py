"""What keeps tasks and rounds bounded as the tables grow, on small tables made up here."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest

from reviewlens.operators import friends, models
from reviewlens.sources import tables
from tests.test_plans import plan_of


def test_influence_settles_in_few_checks(spark, monkeypatch):
    rng, steps = random.Random(2), []
    monkeypatch.setattr(friends, "checkpointed", lambda df: steps.append(df.columns) or models.checkpointed(df))
    rows = [(f"u{k}", [f"u{rng.randrange(400)}" for _ in range(8)] if k % 5 else None) for k in range(400)]
    friends.user_influence(spark.createDataFrame(rows, "user_id string, friends array<string>"))
    assert sum("influence" in columns for columns in steps) <= 3


@pytest.mark.parametrize("size", [2**30, 6 * 2**30])
def test_partitions_grow_with_the_tables(spark, sf0001, monkeypatch, size):
    monkeypatch.setattr(tables, "table_bytes", lambda df: size)
    tables.SizedTables(spark, sf0001).read("review")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.undo()
    tables.SizedTables(spark, sf0001).read("review")
    assert size / partitions <= 2**25


def test_offsets_of_keys_with_many_ratings(spark):
    rng = random.Random(6)
    ratings = [(f"u{rng.randrange(60)}", rng.choice(["hot", f"b{rng.randrange(20)}"]), float(rng.randrange(1, 6))) for _ in range(600)]
    mean = sum(stars for *_, stars in ratings) / len(ratings)
    b, u = defaultdict(float), defaultdict(float)
    for _ in range(3):
        for mine, other, at, its in ((b, u, 1, 0), (u, b, 0, 1)):
            sums = defaultdict(lambda: [0.0, 5.0])
            for row in ratings:
                sums[row[at]][0] += row[2] - mean - other[row[its]]
                sums[row[at]][1] += 1
            mine.update({key: total / n for key, (total, n) in sums.items()})
    _, businesses, users = models.fit_offsets(spark.createDataFrame(ratings, "user_id string, business_id string, stars double"), rounds=3, checkpoint_every=2, most_listed=4)
    assert {row["business_id"]: row["b"] for row in businesses.collect()} == pytest.approx(dict(b))
    assert {row["user_id"]: row["u"] for row in users.collect()} == pytest.approx(dict(u))


def test_examples_are_made_once(spark):
    rows = spark.createDataFrame([(f"r{k:02}", k) for k in range(40)], "review_id string, n int")
    split = models.split_every_tenth(rows)
    assert "Join" not in plan_of(split)
    assert sorted(row["n"] for row in split.where("is_test").collect()) == [9, 19, 29, 39]


LINES = "line_id long, file string, line_no long, delivered timestamp_ntz, line string"


def reviews(spark, review_id):
    """20,000 reviews made up for the test; ``review_id`` is an expression over their number ``id``."""
    return spark.range(20_000, numPartitions=4).selectExpr(
        f"{review_id} AS review_id", "'u' AS user_id", "'b' AS business_id", "3D AS stars", "id AS useful", "0L AS funny", "0L AS cool",
        "'text' AS text", "timestamp_ntz'2020-01-01 00:00:00' AS date")
