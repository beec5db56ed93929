"""Session defaults and the shared working folder for staged writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "loadwright") -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE with skew handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Staged tables and checkpoints go there, never to a machine-local temporary
    folder, so that they survive the loss of an executor. Only a local-mode
    session without a setting gets a fresh folder of its own: there the one
    machine's disk is the shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before staging writes")
        import tempfile
        root = tempfile.mkdtemp(prefix="loadwright-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, without a trailing '/'."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write df once to the shared checkpoint folder and continue from that copy.

    Every later reader sees the same rows (even when the plan holds sampled or
    otherwise nondeterministic steps), and the lineage is cut, so a lost
    executor costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/loadwright/{purpose}-{uuid.uuid4().hex}"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once, compressed, to a fresh folder under the checkpoint root, and continue from that copy."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
