"""Edge cases of delivered lines, conversions, merges and damaged marts. All lines here are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions import row_fingerprint
from reviewlens.plans import pipeline
from reviewlens.sources import convert

RAW = "line_id bigint, file string, line_no bigint, delivered timestamp_ntz, line string"
GOOD = '{"review_id":"a","stars":5,"date":"2020-01-02 03:04:05"}'


def raw_lines(spark, lines, file="drop-20250101/review-001.json"):
    return spark.createDataFrame([(k, file, k, dt.datetime(2025, 1, 1 + k), line) for k, line in enumerate(lines)], RAW)


def write(folder, name, text):
    path = os.path.join(folder, "drops", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_directory_conversion_replaces_and_keeps_empty_objects(spark, scratch):
    write(scratch, "d1/user-001.json", '{"user_id":"a","extra":{}}\n{"user_id":"b"}\n')
    write(scratch, "d1/user-002.json", "".join(f'{{"user_id":"c{k}"}}\n' for k in range(25)))
    src, dst = os.path.join(scratch, "drops"), os.path.join(scratch, "tables")
    report = {row["file"]: row for row in convert.convert_json_directory(spark, src, dst, threshold_mb=0.0002, chunk_size=10).collect()}
    assert {name: (row["mode"], row["rows"]) for name, row in report.items()} == {"d1/user-001.json": ("whole", 2), "d1/user-002.json": ("chunked", 25)}
    table = spark.read.parquet(os.path.join(dst, "user"))
    assert table.where("user_id = 'a'").select(F.to_json("_json")).first()[0] == '{"extra":{},"user_id":"a"}'
    parts = table.where("table = 'd1/user-002'").groupBy(F.col("_metadata.file_path")).count().collect()
    assert sorted(row["count"] for row in parts) == [5, 10, 10]
    write(scratch, "d1/user-002.json", '{"user_id":"c"} trailing\n')
    again = {row["file"]: row["status"] for row in convert.convert_json_directory(spark, src, dst).collect()}
    assert again == {"d1/user-001.json": "converted", "d1/user-002.json": "failed"}
    assert [row[0] for row in spark.read.parquet(os.path.join(dst, "user")).select("table").distinct().collect()] == ["d1/user-001"]


def test_a_failing_and_a_damaged_mart_are_reported_missing(spark, scratch):
    good = spark.range(3)
    bad = spark.range(3).select(F.raise_error(F.lit("broken on purpose")).cast("int").alias("x"))
    spark.range(9).write.parquet(os.path.join(scratch, "bad"))
    failed = pipeline.write_marts({"good": good, "bad": bad, "damaged": good}, scratch)
    assert failed == ["bad"]
    folder = os.path.join(scratch, "damaged")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(os.path.join(folder, name), "wb") as file:
                file.write(b"no parquet")
    audit = pipeline.audit_marts(spark, scratch, ["good", "bad", "damaged"], failed=failed)
    assert {row["table"]: (row["rows"], row["status"]) for row in audit.collect()} == {"good": (3, "ok"), "bad": (None, "missing"), "damaged": (None, "missing")}
    assert pipeline.audit_status(audit) == "partial_success"


def test_rows_a_microsecond_apart_differ(spark):
    rows = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 0, k),) for k in range(2)], "date timestamp_ntz")
    assert rows.select(row_fingerprint(rows.columns)).distinct().count() == 2


@pytest.mark.parametrize("rounds", [20, 25])
def test_further_rounds_hardly_change_the_offsets(spark, sf0001, rounds):
    from reviewlens.operators.models import bias_adjusted_business_ratings
    from reviewlens.sources.tables import load_tables

    review = load_tables(spark, sf0001).review
    few, many = ({row["business_id"]: row["adjusted_rating"] for row in bias_adjusted_business_ratings(review, rounds=n).collect()} for n in (15, rounds))
    assert max(abs(few[k] - many[k]) for k in few) < 1e-3
