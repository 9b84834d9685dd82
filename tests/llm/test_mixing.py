"""Mixes against plain sums over small tables."""

import math
import random
from collections import defaultdict

from reviewlens.llm import mixing

SOURCES = [(None, 2.0), ("a", 3.0), ("b", 1.0), ("small", 50.0), ("empty", 1.0)]


def plain_targets(sizes, weights, share, most):
    """Share out by weight, and share again what is above a source's limit."""
    total, target, open_ = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s]}
    while True:
        rest = total - sum(target[s] for s in sizes if s not in open_)
        found = {s: rest * weights[s] / sum(weights[t] for t in open_) for s in open_}
        above = {s for s in open_ if found[s] >= most * sizes[s]}
        if not above:
            return target | found
        target |= {s: most * sizes[s] for s in above}
        open_ -= above


def test_equals_plain_shares_and_takes_each_as_expected(spark):
    rng = random.Random(12)
    counts = {None: 40, "a": 700, "b": 300, "small": 9, "empty": 3}
    rows = [(source, 0 if source == "empty" else rng.choice([0, 1, 5, 30, 400])) for source, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, source, size, "clash", 0) for i, (source, size) in enumerate(rows)], "doc_id bigint, source string, size bigint, of string, place int")
    sources = spark.createDataFrame(SOURCES, "source string, weight double")
    plan = mixing.plan_mix(docs, sources, share=1.5)
    found = plan.collect()
    sizes = defaultdict(int)
    for source, size in rows:
        sizes[source] += size
    want = plain_targets(sizes, dict(SOURCES), 1.5, 2.0)
    taken, copies = defaultdict(int), defaultdict(int)
    for row in found:
        assert math.isclose(row.target, want[row.source], abs_tol=1e-6) and row.source_size == sizes[row.source]
        rate = row.target / row.source_size if row.source_size else 0
        assert math.floor(rate + 1e-6) <= row.copies <= math.ceil(rate - 1e-6)
        taken[row.source] += row.copies * row["size"]
        copies[row.source] += row.copies
    for source, n in counts.items():
        assert abs(taken[source] - want[source]) <= 400
        assert abs(copies[source] - (n * want[source] / sizes[source] if sizes[source] else 0)) <= 1
    again = mixing.plan_mix(docs.repartition(5, "size"), sources, share=1.5).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.emit_copies(docs, plan).count() == sum(copies.values())


def test_repeated_and_null_rows_and_edge_tables(spark):
    sources = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    table = lambda rows: spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    found = mixing.plan_mix(table([(1, "a", 10), (1, "a", 10), (None, "a", None), (None, "a", 10)]), sources, share=3.0).collect()
    assert [row.copies for row in found] == [2, 2, 2, 2] and {row.target for row in found} == {60.0}
    assert mixing.plan_mix(table([]), sources).count() == 0
