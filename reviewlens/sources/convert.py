"""Converting JSON Lines to Parquet: whole files, chunked parts and directories.

Types are inferred, so every key becomes a column, nested objects and arrays
included. The full line stays beside them as a VARIANT column ``_json``, which
also keeps keys that no column can hold, such as one that is always ``{}``. A
malformed line fails the job rather than becoming a NULL row. Chunking uses
``maxRecordsPerFile``, which caps the rows of every written part without
funnelling a file through one task.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.positions import with_position
from ..session import checkpointed
from .jsonlines import entity_of, is_object, parse_review_lines, payload, review_lines

MIB = 1024 * 1024


def parse_lines(lines: DataFrame, schema) -> DataFrame:
    """``lines`` with their text ``value`` replaced by its keys as columns and the full line as ``_json``.

    A line that is not exactly one JSON object fails the job; blank lines are left out.
    """
    line = F.coalesce(F.when(is_object(payload("value")), payload("value")), F.raise_error(F.lit("a line is not one JSON object")))
    others = [c for c in lines.columns if c != "value"]
    return (lines.where(F.trim("value") != "")
            .select(*others, F.from_json("value", schema).alias("_row"), line.alias("_json"))
            .select(*others, "_row.*", "_json"))


def read_jsonl(spark: SparkSession, path, schema=None) -> DataFrame:
    """Scan JSON Lines (a file, folder, wildcard or list of paths); a bad line fails the job."""
    if schema is None:
        schema = spark.read.option("mode", "FAILFAST").json(path).schema
    return parse_lines(spark.read.text(path), schema)


def jsonl_to_parquet(spark: SparkSession, src, dst: str, chunk_size: int | None = None) -> DataFrame:
    """Convert JSON Lines to a Parquet table, replacing earlier output.

    With ``chunk_size`` every written part holds at most that many rows.
    Returns the table read back.
    """
    writer = read_jsonl(spark, src).write.mode("overwrite")
    if chunk_size:
        writer = writer.option("maxRecordsPerFile", int(chunk_size))
    writer.parquet(dst)
    return spark.read.parquet(dst)


def jsonl_to_parquet_chunked(spark: SparkSession, src, dst: str, chunk_size: int = 1000) -> DataFrame:
    """Convert JSON Lines into Parquet parts of at most ``chunk_size`` rows each."""
    return jsonl_to_parquet(spark, src, dst, chunk_size=chunk_size)


def jsonl_to_parquet_capped(spark: SparkSession, src, dst: str, chunk_size: int = 1000,
                            max_chunks: int | None = None) -> DataFrame:
    """Convert at most ``max_chunks`` chunks of ``chunk_size`` rows, as a development sample.

    ``max_chunks`` of None or 0 converts everything. Which rows are taken is
    not fixed; every part holds at most ``chunk_size`` rows.
    """
    df = read_jsonl(spark, src)
    if max_chunks:
        df = df.limit(int(chunk_size) * int(max_chunks))
    df.write.mode("overwrite").option("maxRecordsPerFile", int(chunk_size)).parquet(dst)
    return spark.read.parquet(dst)


def chunk_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Part files of a written table: chunk (0, 1, ... by file name), file and rows."""
    counts = (spark.read.parquet(path)
              .select(F.col("_metadata.file_name").alias("file"))
              .groupBy("file").agg(F.count(F.lit(1)).alias("rows")))
    return (with_position(counts, "file", "chunk")
            .select((F.col("chunk") - 1).alias("chunk"), "file", "rows"))


def _relative(path_col, root: str):
    """A file path relative to ``root``, for local and URI paths alike."""
    bare = F.regexp_replace(path_col, r"^file:(//)?", "")
    root = (root if re.match(r"[a-z][a-z0-9+.-]*:", root) else os.path.abspath(root)).rstrip("/")
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return F.regexp_replace(bare, "^" + re.escape(root + "/"), "")


def list_json_files(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every ``*.json`` file under ``src_dir``: path, relative file name and size in bytes.

    Only file metadata is read, not the contents.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.json")
            .option("recursiveFileLookup", "true")
            .load(src_dir)
            .select(F.col("path"), _relative(F.col("path"), src_dir).alias("file"),
                    F.col("length").alias("size_bytes")))


def check_json_files(spark: SparkSession, src_dir: str, threshold_mb: float = 100) -> DataFrame:
    """One row per ``*.json`` file: file, entity, path, size_bytes, mode, status, rows.

    Every line of every file is checked in one distributed pass; a file with
    any line that is not one JSON object is 'failed'. Files of at least
    ``threshold_mb`` MiB are converted 'chunked', others 'whole'.
    """
    files = list_json_files(spark, src_dir)
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .text(src_dir)
             .select(F.col("_metadata.file_path").alias("path_uri"),
                     is_object(payload("value")).alias("ok")))
    per_file = (lines.groupBy("path_uri")
                .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("ok")).alias("bad")))
    per_file = per_file.select(_relative(F.col("path_uri"), src_dir).alias("file"),
                               "lines", "bad")
    threshold = float(threshold_mb) * MIB
    return (files.join(per_file, "file", "left")
            .select("file", entity_of("file").alias("entity"), "path", "size_bytes",
                    F.when(F.col("size_bytes") < threshold, "whole").otherwise("chunked").alias("mode"),
                    F.when(F.coalesce(F.col("bad"), F.lit(0)) > 0, "failed").otherwise("converted").alias("status"),
                    F.when(F.coalesce(F.col("bad"), F.lit(0)) > 0, F.lit(None))
                    .otherwise(F.coalesce(F.col("lines"), F.lit(0))).cast("long").alias("rows")))


def convert_json_directory(spark: SparkSession, src_dir: str, dst_dir: str, threshold_mb: float = 100,
                           chunk_size: int = 1000) -> DataFrame:
    """Convert every JSON Lines file under ``src_dir`` into its own Parquet table.

    Each converted file becomes ``<dst_dir>/<entity>/table=<folder>/<name>``,
    one Hive-style partition per file. Types are inferred once per entity,
    keeping every key. 'whole' files are written as one part, 'chunked' files
    as parts of at most ``chunk_size`` rows. An entity's earlier output is
    replaced as a whole, so failed and vanished files leave no table behind.
    Returns the report: file, entity, size_bytes, mode, status, rows.
    """
    report = check_json_files(spark, src_dir, threshold_mb).transform(checkpointed)
    reader = spark.read.option("recursiveFileLookup", "true")
    for (entity,) in sorted(report.select("entity").distinct().collect()):
        own = reader.option("pathGlobFilter", re.sub(r"([\\*?{}\[\]])", r"\\\1", entity) + "*")
        fields = [field for field in own.json(src_dir).schema if field.name != "_corrupt_record"]
        lines = own.text(src_dir).select(_relative(F.col("_metadata.file_path"), src_dir).alias("file"), "value")
        files = report.where((F.col("entity") == entity) & (F.col("status") == "converted"))

        def tables(mode: str) -> DataFrame:
            rows = lines.join(files.where(F.col("mode") == mode).select("file"), "file")
            return parse_lines(rows.select(F.regexp_replace("file", r"\.json$", "").alias("table"), "value"), StructType(fields))

        target = os.path.join(dst_dir, entity)
        (tables("whole").repartition("table").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("table").parquet(target))
        (tables("chunked").write.mode("append").option("maxRecordsPerFile", int(chunk_size))
         .partitionBy("table").parquet(target))
    return report.select("file", "entity", "size_bytes", "mode", "status", "rows")


def converted_parts(spark: SparkSession, dst_dir: str, entities: list[str]) -> DataFrame | None:
    """Part files written per converted file: file (relative .json name) and chunks."""
    frames = [spark.read.parquet(os.path.join(dst_dir, entity))
              .select(F.concat(F.col("table"), F.lit(".json")).alias("file"),
                      F.col("_metadata.file_path").alias("part"))
              for entity in entities]
    if not frames:
        return None
    parts = frames[0]
    for f in frames[1:]:
        parts = parts.unionByName(f)
    return parts.groupBy("file").agg(F.count_distinct("part").alias("chunks"))


def conversion_summary(spark: SparkSession, report: DataFrame, dst_dir: str) -> DataFrame:
    """Rows and parts per converted file, with grand totals on every row."""
    converted = report.where(F.col("status") == "converted")
    entities = sorted(r["entity"] for r in converted.select("entity").distinct().collect())
    parts = converted_parts(spark, dst_dir, entities)
    totals = report.agg(
        F.count(F.lit(1)).alias("total_files_processed"),
        F.coalesce(F.sum(F.when(F.col("status") == "converted", F.col("rows"))), F.lit(0))
        .cast("long").alias("total_rows_converted"))
    joined = converted.join(parts, "file", "left") if parts is not None else converted.withColumn("chunks", F.lit(0))
    return (joined.crossJoin(F.broadcast(totals))
            .select(F.col("file").alias("input"),
                    F.coalesce(F.col("chunks"), F.lit(0)).cast("long").alias("chunks"),
                    F.col("rows").alias("total_rows"),
                    "total_files_processed", "total_rows_converted"))


# Review deliveries held as lines in a table -------------------------------------

def review_object_lines(raw_lines: DataFrame) -> DataFrame:
    """Review delivery lines that are exactly one JSON object."""
    return review_lines(raw_lines).where(is_object(payload("line")))


def convert_review_lines_chunked(spark: SparkSession, raw_lines: DataFrame, dst: str,
                                 chunk_size: int = 1000) -> DataFrame:
    """Write every review line that is one JSON object as a Parquet row, in parts
    of at most ``chunk_size`` rows; return the part manifest (chunk, file, rows).

    Rows keep the line's position and the full JSON payload (every key,
    nested objects and arrays) next to the parsed review columns.
    """
    parsed = parse_review_lines(review_object_lines(raw_lines))
    (parsed.drop("reason", "line")
     .write.mode("overwrite").option("maxRecordsPerFile", int(chunk_size)).parquet(dst))
    return chunk_manifest(spark, dst)


def convert_review_sample(spark: SparkSession, raw_lines: DataFrame, dst: str, chunk_size: int = 1000,
                          max_chunks: int | None = 3) -> DataFrame:
    """Convert only ``max_chunks`` chunks of review lines, as a development sample.

    ``max_chunks`` of 0 or None converts every line. Values that fail their
    check are NULL. Returns the written sample read back.
    """
    parsed = parse_review_lines(review_object_lines(raw_lines))
    if max_chunks:
        parsed = parsed.limit(int(chunk_size) * int(max_chunks))
    (parsed.drop("reason", "line")
     .write.mode("overwrite").option("maxRecordsPerFile", int(chunk_size)).parquet(dst))
    return spark.read.parquet(dst).select("line_id", "review_id", "user_id", "business_id", "stars", "date")


def reconcile_conversion(spark: SparkSession, raw_lines: DataFrame, dst: str) -> DataFrame:
    """Source review lines against the rows read back from the converted table.

    A missing output counts as 0 rows; status is 'ok' when they are equal.
    """
    source = review_object_lines(raw_lines).agg(F.count(F.lit(1)).alias("source_rows"))
    try:
        converted = spark.read.parquet(dst).agg(F.count(F.lit(1)).alias("converted_rows"))
        converted.schema
    except AnalysisException:
        converted = spark.range(1).select(F.lit(0).cast("long").alias("converted_rows"))
    return (source.crossJoin(converted)
            .withColumn("status", F.when(F.col("source_rows") == F.col("converted_rows"), "ok")
                        .otherwise("mismatch")))

