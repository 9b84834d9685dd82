"""Queries without a plain-SQL statement, checked against brute force or their laws."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import models as M
from reviewlens.operators import positions, profiling
from reviewlens.operators import sketches as S
from reviewlens.plans import jobs, pipeline
from reviewlens.schemas import MART_NAMES
from reviewlens.session import work_dir
from reviewlens.sources import convert
from reviewlens.sources.tables import load_tables, table_path
from reviewlens.streaming import jobs as streams
from reviewlens.streaming.latest import LatestRows


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def review_rows(t):
    return t.review.collect()


def test_quantiles_with_one_dominant_value(spark):
    values = [7.0] * 900 + [float(k % 50) for k in range(123)]
    df = spark.createDataFrame([(x, None if x > 20 else -x) for x in values], "a double, b double").repartition(5)
    got = {r["column"]: r for r in profiling.exact_quantiles(df, ["a", "b"], (0.05, 0.5, 0.97)).collect()}
    for column, rows in (("a", values), ("b", [-x for x in values if x <= 20])):
        assert [got[column][q] for q in ("p05", "p50", "p97")] == pytest.approx(np.percentile(rows, [5, 50, 97]))


def test_latest_rows_fold_and_forget(spark):
    path = work_dir(spark, "test_latest")
    table = LatestRows(spark, path, "k", F.col("batch"), fold=2)
    for batch in range(7):
        rows = [(k, batch) for k in range(batch, batch + 3)]
        table.write(spark.createDataFrame(rows, "k int, v int"), batch)
        table.write(spark.createDataFrame(rows, "k int, v int"), batch)  # as after a failure
        assert sorted(table.read().collect()) == [(k, min(k, batch)) for k in range(batch + 3)]
    assert sorted(f for f in os.listdir(f"{path}/changes") if f.startswith("batch")) == ["batch=4", "batch=5", "batch=6"]
    assert sorted(f for f in os.listdir(f"{path}/base") if f.startswith("batch")) == ["batch=3", "batch=5"]


def test_with_position_matches_sorted_order(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(997, 0, -1)], "k string").repartition(7)
    got = positions.with_position(df, "k").collect()
    assert sorted((r["position"], r["k"]) for r in got) == [(i + 1, f"k{i + 1:04d}") for i in range(997)]


def test_approx_distinct_reviewers_within_bounds(t, review_rows):
    cities = collections.defaultdict(set)
    for b in t.business.select("business_id", "city").distinct().collect():
        cities[b["business_id"]].add(b["city"])
    exact_users = collections.defaultdict(set)
    exact_rows = collections.Counter()
    for r in review_rows:
        for c in cities.get(r["business_id"], ()):
            exact_rows[c] += 1
            if r["user_id"] is not None:
                exact_users[c].add(r["user_id"])
    got = {r["city"]: r for r in S.approx_distinct_reviewers_by_city(t.review, t.business).collect()}
    assert set(got) == set(exact_rows)
    within5 = 0
    for city, row in got.items():
        exact = len(exact_users[city])
        assert row["reviews"] == exact_rows[city]
        assert abs(row["reviewers_estimate"] - exact) <= 0.10 * exact
        within5 += abs(row["reviewers_estimate"] - exact) <= 0.05 * exact
    assert within5 >= 0.95 * len(got)


def test_approx_quartiles_rank_bounds(t):
    users = t.users.collect()
    for row in S.approx_user_quartiles(t.users).collect():
        values = sorted(float(u[row["column"]]) for u in users if u[row["column"]] is not None)
        n = len(values)
        assert row["count"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[name]
            assert v in values
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n


def test_heavy_hitters_laws(review_rows, t):
    counts = collections.Counter(r["business_id"] for r in review_rows if r["business_id"] is not None)
    n = sum(counts.values())
    got = {r["business_id"]: r for r in S.heavy_hitter_businesses(t.review).collect()}
    for bid, c in counts.items():
        if c >= 0.01 * n:
            assert bid in got
        if c < 0.009 * n:
            assert bid not in got
    for bid, row in got.items():
        assert abs(row["reviews_estimate"] - counts[bid]) <= 0.001 * n
        assert row["share"] == pytest.approx(row["reviews_estimate"] / n)


def test_bias_adjusted_matches_brute_force(t, review_rows):
    ratings = [(r["user_id"], r["business_id"], r["stars"]) for r in review_rows
               if r["user_id"] is not None and r["business_id"] is not None and r["stars"] is not None]
    m = sum(s for _, _, s in ratings) / len(ratings)
    b = collections.defaultdict(float)
    u = collections.defaultdict(float)
    by_b = collections.defaultdict(list)
    by_u = collections.defaultdict(list)
    for uid, bid, s in ratings:
        by_b[bid].append((uid, s))
        by_u[uid].append((bid, s))
    for _ in range(10):
        b = {bid: sum(s - m - u[uid] for uid, s in rs) / (5 + len(rs)) for bid, rs in by_b.items()}
        u = {uid: sum(s - m - b[bid] for bid, s in rs) / (5 + len(rs)) for uid, rs in by_u.items()}
    got = {r["business_id"]: r for r in M.bias_adjusted_business_ratings(t.review).collect()}
    assert set(got) == set(by_b)
    for bid, rs in by_b.items():
        assert got[bid]["ratings"] == len(rs)
        assert got[bid]["raw_mean"] == pytest.approx(sum(s for _, s in rs) / len(rs))
        assert got[bid]["adjusted_rating"] == pytest.approx(m + b[bid], abs=1e-9)


def _split(review_rows, keep):
    rows = {tuple(r) for r in review_rows if keep(r)}
    ids = collections.Counter(r[0] for r in rows)
    examples = sorted((r for r in rows if ids[r[0]] == 1), key=lambda r: r[0].encode("utf-8"))
    test = [r for i, r in enumerate(examples, start=1) if i % 10 == 0]
    train = [r for i, r in enumerate(examples, start=1) if i % 10 != 0]
    return train, test


def test_star_prediction_beats_business_means(t, review_rows):
    train, test = _split(review_rows, lambda r: all(r[c] is not None for c in
                                                    ("review_id", "user_id", "business_id", "stars")))
    got = {r["review_id"]: r["predicted"] for r in M.review_star_prediction(t.review).collect()}
    assert set(got) == {r[0] for r in test}
    assert all(1.0 <= v <= 5.0 for v in got.values())
    sums = collections.defaultdict(lambda: [0.0, 0])
    for r in train:
        sums[r[2]][0] += r[3]
        sums[r[2]][1] += 1
    overall = sum(r[3] for r in train) / len(train)
    base = math.sqrt(sum(((sums[r[2]][0] / sums[r[2]][1] if r[2] in sums else overall) - r[3]) ** 2
                         for r in test) / len(test))
    model = math.sqrt(sum((got[r[0]] - r[3]) ** 2 for r in test) / len(test))
    assert model <= 0.97 * base


def test_sentiment_classifier_accuracy(t, review_rows):
    _, test = _split(review_rows, lambda r: r["review_id"] is not None and r["stars"] is not None
                     and r["stars"] != 3)
    labels = {r[0]: r[3] >= 4 for r in test}
    got = {r["review_id"]: r for r in M.review_sentiment_classifier(t.review).collect()}
    assert set(got) == set(labels)
    acc = sum(got[k]["positive"] == v for k, v in labels.items()) / len(labels)
    majority = max(sum(labels.values()), len(labels) - sum(labels.values())) / len(labels)
    assert acc >= 0.80 and acc >= majority + 0.10
    assert all(0.0 <= r["probability"] <= 1.0 for r in got.values())


# Streams ----------------------------------------------------------------------

def _valid_lines(raw_rows):
    out = []
    for r in raw_rows:
        f = r["file"]
        if not (f.startswith("drop-") and "/review-" in f and f.endswith(".json")):
            continue
        try:
            o = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        rid, stars, date = o.get("review_id"), o.get("stars"), o.get("date")
        if not isinstance(rid, str) or rid == "":
            continue
        if isinstance(stars, bool) or not isinstance(stars, (int, float)) or stars not in (1, 2, 3, 4, 5):
            continue
        try:
            when = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S") if isinstance(date, str) and len(date) == 19 else None
        except ValueError:
            when = None
        if when is None:
            continue
        out.append((r, o, float(stars), when))
    return out


def test_stream_totals_survive_batches_and_restart(spark, t, review_rows, scratch):
    # Split the review table into four part files, stream the first two, restart, stream the rest.
    src = os.path.join(scratch, "review_parts")
    t.review.repartition(4).write.parquet(src)
    parts = sorted(p for p in os.listdir(src) if p.endswith(".parquet"))
    first = os.path.join(scratch, "incoming")
    os.makedirs(first)
    for p in parts[:2]:
        os.link(os.path.join(src, p), os.path.join(first, p))
    out = work_dir(spark, "test_totals")
    streams.stream_business_rating_totals(spark, first, out, max_files_per_trigger=1, fold=2).collect()
    for p in parts[2:]:
        os.link(os.path.join(src, p), os.path.join(first, p))
    got = {r["business_id"]: r for r in
           streams.stream_business_rating_totals(spark, first, out, max_files_per_trigger=1, fold=2).collect()}
    exact = collections.defaultdict(lambda: [0, 0, 0.0])
    for r in review_rows:
        if r["business_id"] is None:
            continue
        e = exact[r["business_id"]]
        e[0] += r["review_id"] is not None
        if r["stars"] is not None:
            e[1] += 1
            e[2] += r["stars"]
    assert set(got) == set(exact)
    for bid, (n, rated, s) in exact.items():
        assert (got[bid]["reviews"], got[bid]["rated"]) == (n, rated)
        assert got[bid]["stars_sum"] == pytest.approx(s)
        if rated:
            assert got[bid]["mean_stars"] == pytest.approx(s / rated)
        else:
            assert got[bid]["mean_stars"] is None


def _deliver(lines, scratch, name, drops):
    """Add the lines of some drops to the folder ``name`` as one file, newer than those before it."""
    part, folder = os.path.join(scratch, f"{name}-part-{drops[0]:%d}"), os.path.join(scratch, name)
    lines.where(F.col("delivered").between(drops[0], drops[-1])).coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    (file,) = (f for f in os.listdir(part) if f.endswith(".parquet"))
    os.link(os.path.join(part, file), os.path.join(folder, f"{drops[0]:%d}.parquet"))
    return folder


def _in_drops(t, scratch, name, run):
    """``run(folder)`` after two files of drops and again, restarted, after three more."""
    drops = sorted(r[0] for r in t.raw_lines.select("delivered").distinct().collect())
    size = -(-len(drops) // 5)
    for k in range(0, len(drops), size):
        folder = _deliver(t.raw_lines, scratch, name, drops[k:k + size])
        if k == size:
            run(folder)
    return run(folder)


def test_stream_monthly_counts_match_brute_force(spark, t, sf001, scratch):
    valid = _valid_lines(t.raw_lines.collect())
    drops = sorted({r["delivered"] for r, _, _, _ in valid})
    max_date = {d: max(w for r, _, _, w in valid if r["delivered"] == d) for d in drops}
    months = collections.defaultdict(lambda: [0, 0.0])
    late = 0
    for r, _, stars, when in valid:
        earlier = [max_date[d] for d in drops if d < r["delivered"]]
        month_end = (dt.datetime(when.year + (when.month == 12), when.month % 12 + 1, 1))
        if earlier and month_end <= max(earlier) - dt.timedelta(days=30):
            late += 1
            continue
        key = dt.date(when.year, when.month, 1)
        months[key][0] += 1
        months[key][1] += stars
    out = work_dir(spark, "test_monthly")
    once = sorted(streams.stream_monthly_review_counts(
        spark, table_path(sf001, "raw_lines"), work_dir(spark, "test_monthly_once")).collect())
    got = {r["month"]: r for r in _in_drops(t, scratch, "monthly", lambda folder: streams.stream_monthly_review_counts(
        spark, folder, out, max_files_per_trigger=1).collect())}
    assert sorted(got.values()) == once
    assert set(got) == set(months)
    for k, (n, s) in months.items():
        assert got[k]["lines"] == n and got[k]["mean_stars"] == pytest.approx(s / n)
    assert streams.late_line_count(spark, out).first()["late_lines"] == late


def test_stream_ingest_keeps_latest_version(spark, t, sf001, scratch):
    valid = _valid_lines(t.raw_lines.collect())
    best = {}
    for r, o, stars, when in valid:
        key = (r["delivered"], r["file"], r["line_no"])
        if o["review_id"] not in best or key > best[o["review_id"]][0]:
            best[o["review_id"]] = (key, r["line_id"], stars)
    got = {r["review_id"]: r for r in jobs.stream_ingest_reviews(spark, sf001).collect()}
    out = work_dir(spark, "test_ingest")
    parts = _in_drops(t, scratch, "ingest", lambda folder: streams.stream_ingest_reviews(
        spark, folder, out, max_files_per_trigger=1, fold=2).collect())
    assert {r["review_id"]: r for r in parts} == got and len(parts) == len(got)
    assert set(got) == set(best)
    for rid, (_, line_id, stars) in best.items():
        assert got[rid]["line_id"] == line_id and got[rid]["stars"] == stars


# Conversion and pipeline ---------------------------------------------------------

def test_review_chunks_laws(spark, t, sf001):
    lines = len([1 for r in t.raw_lines.collect() if r["file"].startswith("drop-") and "/review-" in r["file"]
                 and r["file"].endswith(".json") and _is_object(r["line"])])
    manifest = convert.convert_review_lines_chunked(spark, t.raw_lines, work_dir(spark, "t_chunks"), 100).collect()
    assert sorted(r["chunk"] for r in manifest) == list(range(len(manifest)))
    assert all(1 <= r["rows"] <= 100 for r in manifest)
    assert sum(r["rows"] for r in manifest) == lines
    assert len(manifest) >= math.ceil(lines / 100)
    sample = convert.convert_review_sample(spark, t.raw_lines, work_dir(spark, "t_sample"), 100, 3)
    assert sample.count() == min(lines, 300) and sample.select("line_id").distinct().count() == min(lines, 300)
    everything = convert.convert_review_sample(spark, t.raw_lines, work_dir(spark, "t_all"), 100, 0)
    assert everything.count() == lines
    rec = jobs.reconcile_conversion(spark, sf001).first()
    assert (rec["source_rows"], rec["converted_rows"], rec["status"]) == (lines, lines, "ok")


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_jsonl_round_trip_keeps_nested_keys(spark, scratch):
    # Made-up review lines with an extra nested object and an array.
    src = os.path.join(scratch, "in.json")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write('{"review_id": "a", "stars": 5, "date": "2018-07-07 22:09:11", '
                 '"reactions": {"like": 2}, "photo_ids": ["p1", "p2"]}\n')
        fh.write('{"review_id": "b", "stars": 4.5, "date": "2018-07-08 01:00:00"}\n')
    out = convert.jsonl_to_parquet(spark, src, os.path.join(scratch, "out"), chunk_size=1)
    rows = {r["review_id"]: r for r in out.collect()}
    assert dict(out.dtypes)["stars"] == "double"
    assert rows["a"]["reactions"]["like"] == 2 and list(rows["a"]["photo_ids"]) == ["p1", "p2"]
    assert rows["a"]["date"] == "2018-07-07 22:09:11"
    assert len([p for p in os.listdir(os.path.join(scratch, "out")) if p.endswith(".parquet")]) == 2
    bad = os.path.join(scratch, "bad.json")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write('{"review_id": "a"}\n{"review_id": \n')
    with pytest.raises(Exception):
        convert.jsonl_to_parquet(spark, bad, os.path.join(scratch, "bad_out"))


def test_build_marts_audit_and_missing_mart(spark, sf001):
    out = work_dir(spark, "t_marts")
    audit = {r["table"]: r for r in pipeline.build_review_marts(spark, sf001, out).collect()}
    assert set(audit) == set(MART_NAMES) and all(r["status"] == "ok" for r in audit.values())
    for name in ("top_businesses_all_cities", "rating_tiers_analysis"):
        assert audit[name]["rows"] == getattr(jobs, name)(spark, sf001).count()
    again = pipeline.audit_marts(spark, out, MART_NAMES + ["not_written"])
    assert pipeline.audit_status(again) == "partial_success"
    assert again.where(F.col("table") == "not_written").first()["rows"] is None
    overview = pipeline.marts_overview(spark, out).first()
    assert overview["top_businesses"] == audit["top_businesses_all_cities"]["rows"]


def test_missing_input_fails(spark, scratch):
    with pytest.raises(pipeline.MissingInputError):
        pipeline.build_review_marts(spark, scratch, os.path.join(scratch, "marts"))


def test_capped_conversion(spark, scratch):
    # Made-up lines: 35 reviews, converted in chunks of 10 with a cap of 3 chunks.
    src = os.path.join(scratch, "many.json")
    with open(src, "w", encoding="utf-8") as fh:
        for i in range(35):
            fh.write(json.dumps({"review_id": f"r{i}", "stars": 1 + i % 5}) + "\n")
    capped = convert.jsonl_to_parquet_capped(spark, src, os.path.join(scratch, "capped"), 10, 3)
    assert capped.count() == 30
    whole = convert.jsonl_to_parquet_capped(spark, src, os.path.join(scratch, "whole"), 10, 0)
    assert whole.count() == 35


def test_table_helpers(spark, sf001, scratch):
    from reviewlens.sources.tables import read_table_parts, register_views

    register_views(spark, sf001, ["business", "review"])
    assert spark.sql("SELECT count(*) AS n FROM review").first()["n"] == spark.read.parquet(
        table_path(sf001, "review")).count()
    # Two copies of the same part: a wildcard scan keeps both.
    part = os.path.join(scratch, "parts")
    spark.read.parquet(table_path(sf001, "business")).write.parquet(os.path.join(part, "a"))
    spark.read.parquet(table_path(sf001, "business")).write.parquet(os.path.join(part, "b"))
    both = read_table_parts(spark, os.path.join(part, "*", "*.parquet"))
    assert both.count() == 2 * spark.read.parquet(table_path(sf001, "business")).count()
    src = os.path.join(scratch, "lines.json")
    with open(src, "w", encoding="utf-8") as fh:
        for i in range(25):
            fh.write(json.dumps({"review_id": f"made-up-{i}", "stars": 3}) + "\n")
    out = convert.jsonl_to_parquet_chunked(spark, src, os.path.join(scratch, "chunks"), 10)
    manifest = convert.chunk_manifest(spark, os.path.join(scratch, "chunks")).collect()
    assert out.count() == 25 and sum(r["rows"] for r in manifest) == 25
    assert all(r["rows"] <= 10 for r in manifest)


def test_refresh_all_reports_every_stage(spark, sf001):
    rows = jobs.refresh_all(spark, sf001).collect()
    stages = {(r["stage"], r["table"]): r for r in rows}
    assert {t for s, t in stages if s == "marts"} == set(MART_NAMES)
    assert all(r["status"] == "ok" for r in rows)
    distinct_ids = (load_tables(spark, sf001).review.where(F.col("review_id").isNotNull())
                    .select("review_id").distinct().count())
    assert stages[("ingest", "review_merged")]["rows"] >= distinct_ids


def test_business_kpis_without_city_column(spark, t):
    from reviewlens.operators import business as B
    from reviewlens.operators import rollups as D

    top = B.top_businesses_all_cities(t.business, t.review)
    row = D.business_kpis(top.drop("city")).first()
    assert row["cities"] == top.select("primary_category").distinct().where(F.col("primary_category").isNotNull()).count()
