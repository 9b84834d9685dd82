"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job relies on. All are session-level and safe to
# set on a session someone else created.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app_name: str = "reviewlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    On a cluster pass ``master=None`` so the launcher's master is kept, and
    size ``shuffle_partitions`` to the data (about 128 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **RUNTIME_CONF,
        **(extra or {}),
    }
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes``.

    Starts with one shuffle partition per ``partition_bytes`` of input (the
    aggregations here shrink data, so this is an upper bound) and lets
    adaptive execution coalesce small ones and split skewed ones toward the
    same advisory size. File splits use the same target, so scan tasks and
    shuffle tasks hold similar amounts of data in executor memory. For fewer,
    larger partitions raise ``partition_bytes``.
    """
    partitions = max(8, -(-int(input_bytes) // int(partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def apply_sizing(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> None:
    """Apply ``sizing_conf`` to a running session (all are runtime SQL settings)."""
    for key, value in sizing_conf(input_bytes, partition_bytes).items():
        spark.conf.set(key, value)


def table_bytes(df) -> int:
    """Size of the files that a table read from Parquet consists of, as the planner knows it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def apply_runtime_conf(spark: SparkSession) -> None:
    """Switch on adaptive execution and skew-join splitting for this session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running jobs "
                "that write tables or cut lineage")
        root = tempfile.mkdtemp(prefix="reviewlens-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "reviewlens", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df):
    """``df`` materialised with a reliable checkpoint, cutting its lineage.

    The data goes to the shared checkpoint folder, so it survives the loss of
    the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    # A reliable checkpoint computes its input once to count it and again to
    # write it; persisting first makes the write read the cached blocks.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, name: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written once to the shared folder of ``spark.checkpoint.dir`` and read back.

    The files outlive the executors that wrote them, so later stages never
    have to compute ``df`` again. Rows that differ in one of the columns ``folders`` go to different folders.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
