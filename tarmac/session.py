"""Session settings and shared scratch locations.

Jobs that must write (landing, marts, publication, stream checkpoints) put
their files under a *work root*.  On a cluster this is the shared folder named
by ``spark.checkpoint.dir``; it is read from the session and never replaced
here.  Callers (and tests) that run without one must set it themselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so zoned functions agree with the data's clocks."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Read JSON objects that repeat a key (the last value counts) instead of taking them for malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A local-mode session without one (a laptop or a test) gets a fresh
    folder of its own; a cluster session without one is an error, since only
    the deployment knows a folder every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir to a location every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-checkpoints-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str, run_id: str | None = None) -> str:
    """A folder for one run of one job, below the session's shared checkpoint folder."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/tarmac/{purpose}/{run_id}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back, for steps that read it several times."""
    folder = work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Settings suggested for large clusters, to pass to ``SparkSession.builder.config``.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the explicit skew handling in the operators does not
    depend on it.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }
