"""The latest row of each key, kept as a table by a stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch to ``<path>/batch=<id>``; a replayed batch replaces its own rows."""
    (df.withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no batch has written to it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class LatestRows:
    """A table with one row per key: the one with the greatest ``order``.

    Each batch writes only its own rows, to ``<path>/changes``. Every ``fold``
    batches the whole table is written to ``<path>/base``, and reading
    starts from there, so neither reads nor writes grow with the number
    of batches. What the base before the newest already held is removed then,
    if this object wrote it. Readers thus have ``fold`` batches of time to finish.
    ``order`` may use the column ``batch``.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Column, fold: int = 16) -> None:
        self.spark, self.key, self.order, self.fold = spark, key, order, fold
        self.base, self.changes = f"{path}/base", f"{path}/changes"
        self.written: list[tuple[str, int]] = []

    def _newest_base(self, before: int | None = None) -> int:
        """The last batch that the newest base holds (of those before a batch), or -1."""
        base = read_or_none(self.spark, self.base)
        if base is None:
            return -1
        found = (base if before is None else base.where(F.col("batch") < before)).agg(F.max("batch")).first()[0]
        return -1 if found is None else found

    def _latest(self, rows: DataFrame) -> DataFrame:
        names = [name for name in rows.columns if name not in (self.key, "batch")]
        return (rows.groupBy(self.key).agg(F.max_by(F.struct(*names), self.order).alias("latest"))
                .select(self.key, "latest.*"))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current table, or None before the first row; ``before`` leaves out bases from that batch on."""
        newest = self._newest_base(before)
        base, changes = read_or_none(self.spark, self.base), read_or_none(self.spark, self.changes)
        parts = ([base.where(F.col("batch") == newest)] if newest >= 0 else []) + (
            [changes.where(F.col("batch") > newest)] if changes is not None else [])
        return self._latest(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])) if parts else None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch."""
        write_batch(self._latest(rows.withColumn("batch", F.lit(int(batch_id)))), self.changes, batch_id)
        self.written.append((self.changes, batch_id))
        if (batch_id + 1) % self.fold == 0:
            held = self._newest_base(before=batch_id)
            current = self.read(before=batch_id)
            if current is not None:
                write_batch(current, self.base, batch_id)
                self._forget(held)
                self.written.append((self.base, batch_id))

    def _forget(self, held: int) -> None:
        """Remove the changes that the base ``held`` contains, and the bases before it."""
        old = [(path, n) for path, n in self.written if n < held or (n == held and path == self.changes)]
        for path, n in old:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch={n}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = [entry for entry in self.written if entry not in old]
