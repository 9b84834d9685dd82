"""Structured Streaming jobs over the review table and the delivered lines.

All three read a Parquet table as a file stream and keep their progress in a
checkpoint folder, so a stopped job restarts after its last committed batch.
Batch outputs are written to a ``batch=<id>`` partition with dynamic
partition overwrite: a batch replayed after a failure rewrites the same
partition, so no line is lost or applied twice.

- ``stream_business_rating_totals``: a stateful streaming aggregation
  (state store) emitting updated per-business totals each batch.
- ``stream_monthly_review_counts``: monthly counts of valid review lines,
  dropping lines whose month closed more than 30 days before the latest
  event seen in earlier drops (a per-drop watermark on calendar months).
- ``stream_ingest_reviews``: the current review table, latest version per
  review_id, with invalid lines sent to a quarantine table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import RAW_LINES, REVIEW
from ..sources.jsonlines import parse_review_lines
from .latest import LatestRows, read_or_none, write_batch

WATERMARK_DAYS = 30


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a file or a folder of parts) read as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Running totals per business ------------------------------------------------------

def _business_totals(spark: SparkSession, out_dir: str, fold: int = 16) -> LatestRows:
    return LatestRows(spark, os.path.join(out_dir, "totals"), "business_id", F.col("batch"), fold)


def stream_business_rating_totals(spark: SparkSession, review_path: str, out_dir: str,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True, fold: int = 16) -> DataFrame:
    """Keep per-business review counts and star sums current as reviews stream in.

    The aggregation state lives in the checkpoint's state store. Each batch
    writes the new totals of the businesses it touched to the table under
    ``<out_dir>/totals``, which ``current_business_totals`` reads at any time.
    Returns the totals once the available input is processed.
    """
    reviews = file_stream(spark, review_path, REVIEW, max_files_per_trigger)
    totals = (reviews.where(F.col("business_id").isNotNull())
              .groupBy("business_id")
              .agg(F.count("review_id").alias("reviews"),
                   F.count("stars").alias("rated"),
                   F.coalesce(F.sum("stars"), F.lit(0.0)).alias("stars_sum")))
    _run(totals.writeStream.outputMode("update").foreachBatch(_business_totals(spark, out_dir, fold).write),
         os.path.join(out_dir, "checkpoint"), available_now)
    return current_business_totals(spark, out_dir)


def current_business_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per business, with the mean stars."""
    totals = _business_totals(spark, out_dir).read()
    if totals is None:
        totals = spark.createDataFrame([], "business_id STRING, reviews BIGINT, rated BIGINT, stars_sum DOUBLE")
    return totals.select("business_id", "reviews", "rated", "stars_sum",
                         F.try_divide(F.col("stars_sum"), F.col("rated")).alias("mean_stars"))


# Monthly counts with a per-drop watermark ------------------------------------------

def _month_end(date_col):
    """First instant of the month after ``date_col``."""
    return F.add_months(F.trunc(date_col.cast("date"), "month"), 1).cast("timestamp_ntz")


def stream_monthly_review_counts(spark: SparkSession, raw_lines_path: str, out_dir: str,
                                 max_files_per_trigger: int | None = None,
                                 watermark_days: int = WATERMARK_DAYS,
                                 available_now: bool = True) -> DataFrame:
    """Monthly counts of delivered valid review lines, ignoring lines that arrive too late.

    Drops (lines with one delivered time) are taken in delivered order. For
    a drop, W is the greatest date of valid review lines in earlier drops
    minus ``watermark_days``; a line whose month ends at or before W is late:
    it is counted in ``<out_dir>/late`` instead. Per-drop maxima are kept in
    ``<out_dir>/drops``, so the bound is the same however drops are batched.
    Returns month, lines and mean_stars over all accepted lines.
    """
    lines = file_stream(spark, raw_lines_path, RAW_LINES, max_files_per_trigger)
    drops_path = os.path.join(out_dir, "drops")
    months_path = os.path.join(out_dir, "months")
    late_path = os.path.join(out_dir, "late")

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = (parse_review_lines(batch).where(F.col("reason").isNull())
                 .select("delivered", "date", "stars").persist())  # parsed once for the three outputs
        drops = valid.groupBy("delivered").agg(F.max("date").alias("max_date"))
        earlier = read_or_none(spark, drops_path)
        known = drops.select("delivered", "max_date")
        if earlier is not None:
            known = (earlier.where(F.col("batch") < batch_id)
                     .select("delivered", "max_date").unionByName(known))
        # One row per drop: the bound comes from all drops delivered before it.
        before = Window.orderBy("delivered").rowsBetween(Window.unboundedPreceding, -1)
        bounds = (known.groupBy("delivered").agg(F.max("max_date").alias("max_date"))
                  .withColumn("seen", F.max("max_date").over(before))
                  .select("delivered",
                          (F.col("seen") - F.make_interval(days=F.lit(watermark_days))).alias("bound")))
        tagged = (valid.join(F.broadcast(bounds), "delivered", "left")
                  .withColumn("late", F.coalesce(_month_end(F.col("date")) <= F.col("bound"), F.lit(False))))
        accepted = (tagged.where(~F.col("late"))
                    .groupBy(F.trunc(F.col("date").cast("date"), "month").alias("month"))
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("stars").alias("stars_sum")))
        late = tagged.where(F.col("late")).agg(F.count(F.lit(1)).alias("late_lines"))
        write_batch(accepted, months_path, batch_id)
        write_batch(late, late_path, batch_id)
        write_batch(drops, drops_path, batch_id)
        valid.unpersist()

    _run(lines.writeStream.foreachBatch(write), os.path.join(out_dir, "checkpoint"), available_now)
    return monthly_counts(spark, out_dir)


def monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines and mean stars per month, summed over all batches."""
    months = spark.read.parquet(os.path.join(out_dir, "months"))
    return (months.groupBy("month")
            .agg(F.sum("lines").alias("lines"), (F.sum("stars_sum") / F.sum("lines")).alias("mean_stars"))
            .orderBy("month"))


def late_line_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines ignored as late, over all batches (the side output)."""
    return spark.read.parquet(os.path.join(out_dir, "late")).agg(F.sum("late_lines").alias("late_lines"))


# Current review table ------------------------------------------------------------

CURRENT_COLUMNS = ["review_id", "line_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                   "text", "date", "delivered", "file", "line_no"]


def stream_ingest_reviews(spark: SparkSession, raw_lines_path: str, out_dir: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, fold: int = 16) -> DataFrame:
    """Keep a current review table from delivered lines: latest valid version per review_id.

    Each batch adds its valid lines to the table under ``<out_dir>/current``, where the
    greatest (delivered, file, line_no) wins; invalid lines go to
    ``<out_dir>/quarantine`` with their reason. Returns the current table.
    """
    lines = file_stream(spark, raw_lines_path, RAW_LINES, max_files_per_trigger)
    quarantine_path = os.path.join(out_dir, "quarantine")
    current = LatestRows(spark, os.path.join(out_dir, "current"), "review_id",
                         F.struct("delivered", "file", "line_no"), fold)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_review_lines(batch).select(*CURRENT_COLUMNS, "reason", "line").persist()
        write_batch(parsed.where(F.col("reason").isNotNull())
                    .select("line_id", "file", "line_no", "reason", "line"), quarantine_path, batch_id)
        current.write(parsed.where(F.col("reason").isNull()).select(*CURRENT_COLUMNS), batch_id)
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write), os.path.join(out_dir, "checkpoint"), available_now)
    latest = current.read()
    if latest is None:
        return spark.createDataFrame([], "review_id STRING, line_id BIGINT, user_id STRING, business_id STRING, "
                                         "stars DOUBLE, useful BIGINT, text STRING, date TIMESTAMP_NTZ")
    return latest.select("review_id", "line_id", "user_id", "business_id", "stars", "useful", "text", "date")
