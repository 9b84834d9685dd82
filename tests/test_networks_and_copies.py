"""Influence, copied reviews, recommendations and distances against brute-force versions on small tables made up here."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from reviewlens.operators.friends import user_influence
from reviewlens.operators.models import recommend_businesses, split_every_tenth, unique_examples
from reviewlens.operators.nearby import nearby_pairs
from reviewlens.sources.tables import load_tables


def solved_influence(lists):
    """The influence equations as one linear system."""
    names = sorted(lists)
    at = {name: k for k, name in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for name, friends in lists.items():
        known = {at[f] for f in friends if f in at and f != name}
        flow[sorted(known) or slice(None), at[name]] = 1 / (len(known) or len(names))
    found = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15))
    return dict(zip(names, found, strict=True))


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    names = [f"u{k}" for k in range(60)]
    rows = [(name, rng.choice([None, [], rng.choices([*names, "hub", "stranger", None, name], k=rng.randrange(1, 9))])) for name in names]
    rows += [("hub", ["u1"]), ("u1", ["hub", "hub"]), ("u1", ["u2"]), (None, ["hub"]), *((f"fan{k}", ["hub"]) for k in range(150))]
    lists = defaultdict(set)
    for name, friends in rows:
        if name:
            lists[name] |= set(friends or [])
    found = {row["user_id"]: row for row in user_influence(spark.createDataFrame(rows, "user_id string, friends array<string>")).collect()}
    want = solved_influence(lists)
    assert set(found) == set(want)
    for name, row in found.items():
        assert row["influence"] == pytest.approx(want[name], rel=1e-3)
        assert row["listed_by"] == sum(name in friends for other, friends in lists.items() if other != name)


def words(text):
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


def plain_groups(rows):
    """Groups found by comparing all pairs of reviews."""
    rows = [(r, u, {tuple(w[k:k + 3]) for k in range(len(w) - 2)}) for r, u, w in ((r, u, words(t)) for r, u, t in rows) if r and u and len(w) >= 8]
    group = {r: r for r, _, _ in rows}
    copied = set()
    for (r, u, a), (s, v, b) in itertools.combinations(rows, 2):
        if r != s and u != v and len(a & b) >= 0.8 * len(a | b):
            copied |= {r, s}
            low, high = sorted([group[r], group[s]])
            group = {k: low if g == high else g for k, g in group.items()}
    sizes = defaultdict(int)
    for r in copied:
        sizes[group[r]] += 1
    return sorted((r, group[r], sizes[group[r]]) for r in copied)


def test_pairs_across_the_date_line_and_a_pole(spark):
    spots = [("a", "x", 10.0, 179.99), ("b", "x", 10.0, -179.99), ("c", "x", 89.99, 0.0), ("d", "x", 89.99, 180.0), ("e", "y", 10.0, 179.99), ("a", "x", 10.0, 179.98),
             *((f"m{k}", "x", 0.0, k * 0.02) for k in range(8))]
    found = nearby_pairs(spark.createDataFrame(spots, "business_id string, category string, latitude double, longitude double"), 5.0)
    close = {(f"m{k}", f"m{j}") for k in range(8) for j in range(k + 1, min(k + 3, 8))}  # 0.02 degrees are 2.2 km
    assert sorted(map(tuple, found.collect())) == sorted({("a", "b"), ("c", "d")} | close)


def test_recommendations_are_new_to_the_user_and_better_than_average(spark, sf001):
    review = load_tables(spark, sf001).review
    rows = split_every_tenth(unique_examples(review, ["review_id", "user_id", "business_id", "stars"], keep=["user_id", "business_id", "stars"])).collect()
    known, tested = defaultdict(set), defaultdict(list)
    for row in rows:
        if row["is_test"]:
            tested[row["business_id"]].append(row["stars"])
        else:
            known[row["user_id"]].add(row["business_id"])
    everything = set().union(*known.values())
    found = defaultdict(list)
    for row in recommend_businesses(review).collect():
        found[row["user_id"]].append((row["rank"], row["business_id"], row["predicted"]))
    assert set(found) == set(known)
    for user, best in found.items():
        best.sort()
        assert [rank for rank, _, _ in best] == list(range(1, min(10, len(everything - known[user])) + 1))
        assert len({b for _, b, _ in best} - known[user]) == len(best)
        stars = [predicted for _, _, predicted in best]
        assert stars == sorted(stars, reverse=True) and 1 <= stars[-1] <= stars[0] <= 5
    means = [np.mean(tested[b]) for best in found.values() for _, b, _ in best if b in tested]
    assert np.mean(means) >= np.mean([s for stars in tested.values() for s in stars]) + 0.5
