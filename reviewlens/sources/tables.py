"""Reading the input tables.

A table is a Parquet file or folder named ``<name>.parquet`` (or ``<name>``)
under a tables folder. Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the query uses.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..session import apply_runtime_conf, apply_sizing, table_bytes

#: Compressed bytes of the input tables for each partition. Their rows take many times that in memory.
PARTITION_BYTES = 32 * 1024 * 1024
#: Inputs that would need more partitions get larger ones.
MOST_PARTITIONS = 100_000

INPUT_TABLES = ("business", "users", "review", "tip", "raw_lines")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name``: ``<name>.parquet`` when present, else ``<name>``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Scan a Parquet table (file, folder or wildcard) and optionally name it for SQL.

    A wildcard scans every matching part as one table; repeated rows stay.
    """
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_table_parts(spark: SparkSession, pattern: str) -> DataFrame:
    """Scan every Parquet file matching a wildcard as one table."""
    return spark.read.parquet(pattern)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the input tables of one tables folder."""

    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.tables_dir, name))

    @property
    def business(self) -> DataFrame:
        return self.read("business")

    @property
    def users(self) -> DataFrame:
        return self.read("users")

    @property
    def review(self) -> DataFrame:
        return self.read("review")

    @property
    def tip(self) -> DataFrame:
        return self.read("tip")

    @property
    def raw_lines(self) -> DataFrame:
        return self.read("raw_lines")


class SizedTables(Tables):
    """Tables that size the session's partitions to those a job reads, as it asks for them."""

    def __init__(self, spark: SparkSession, tables_dir: str) -> None:
        super().__init__(spark, tables_dir)
        object.__setattr__(self, "sizes", {})
        apply_runtime_conf(spark)

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        self.sizes[name] = table_bytes(df)
        total = sum(self.sizes.values())
        apply_sizing(self.spark, total, max(PARTITION_BYTES, total // MOST_PARTITIONS))
        return df


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def register_views(spark: SparkSession, tables_dir: str, names=INPUT_TABLES) -> None:
    """Name each input table as a temporary view for SQL."""
    for name in names:
        read_table(spark, table_path(tables_dir, name), view=name)
