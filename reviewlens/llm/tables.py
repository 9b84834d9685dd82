"""Reading tables, and storing intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; splits rows into folds."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % divisor


def class_sample(rows: DataFrame, class_col: str, hash_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` hashes of each class: the smallest in each of as many bins.

    The choice depends on the hashes alone. Partial aggregation keeps a class
    that holds most rows from meeting in one task. Returns (class, hash).
    """
    return (rows.where(F.col(class_col).isNotNull())
            .groupBy(F.col(class_col).alias("class"), F.pmod(F.col(hash_col), F.lit(per_class)).alias("bin"))
            .agg(F.min(hash_col).alias("hash")).drop("bin"))
