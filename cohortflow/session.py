"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: cohort and activity days are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that stage data, checkpoint lineage or keep streaming state write
    below this folder, so that every executor (and a restarted driver) sees
    the same files.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/cohortflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df):
    """Compute ``df`` once into the shared folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan:
    the branches then read the checkpoint instead of recomputing it, and a
    lost executor costs a re-read rather than a recomputation from scratch.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Session settings the jobs are designed for on a large cluster.
RECOMMENDED_CONF = {
    # Re-plan at run time from measured sizes: broadcast small sides, coalesce small partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Split a join partition holding a hot key (such as the all-zero advertising id).
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let the rebalance hint before partitioned writes split hot output partitions.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Cohort and activity days are UTC days.
    "spark.sql.session.timeZone": "UTC",
    # Parquet splits of about one HDFS/object-store block per task.
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_recommended_conf(builder):
    """Add :data:`RECOMMENDED_CONF` to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
