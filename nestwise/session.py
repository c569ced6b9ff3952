"""Session helpers: a tuned local session and a shared scratch area for intermediate tables.

Intermediate tables are written under the folder named by the session's
``spark.checkpoint.dir`` (a shared file system on a cluster).  Only a local
session that leaves this setting out gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "nestwise") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir``, then the context's checkpoint directory.
    When both are unset, a local session gets a new temporary folder; a
    cluster session gets an error, since its executors share no local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="nestwise-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


_RUN_ID = uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under the shared scratch area for one intermediate table."""
    return f"{checkpoint_root(spark)}/nestwise-scratch/{_RUN_ID}/{label}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch area and read it back.

    This cuts the lineage (an executor loss re-reads files instead of
    recomputing upstream shuffles) and lets later passes prune columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def training_parts(df: DataFrame, label: str, part: int = 20_000) -> DataFrame:
    """Like ``materialize``, in equal parts of at least ``part`` rows, but no more parts than cores.

    Trees read their rows many times, so each pass takes as long as its largest part; and
    every part sends its own statistics of all nodes, so further parts only add to what is sent.
    """
    rows = materialize(df, label)
    parts = min(rows.count() // part, df.sparkSession.sparkContext.defaultParallelism)
    return materialize(rows.repartition(parts), label) if parts > 1 else rows.coalesce(1)
