"""Streaming replication: landed files drained in bounded micro-batches.

Each stream reads a landing folder of Parquet files with a fixed schema,
bounds every micro-batch with ``maxFilesPerTrigger`` and runs with
``trigger(availableNow=True)``: it consumes what has landed, stops when
caught up, and a later start resumes from the checkpoint of consumed files.

``foreachBatch`` is at-least-once, so every batch write is idempotent:
targets are snapshot tables committed under the batch id, and a replayed
batch whose snapshot is already complete is skipped. No watermark is used:
late restatements must be applied, not dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions.columns import day_of, parse_day
from cohortflow.operators.merge import reject_null, upsert, upsert_if_newer
from cohortflow.operators.dedupe import latest_per_key
from cohortflow.plans.mediation import flatten_mediation
from cohortflow.sinks.tables import PartitionedTable, SnapshotTable, path_exists


def _landing_stream(spark: SparkSession, landing: str, schema: StructType,
                    max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_upsert(spark: SparkSession, landing: str, schema: StructType, target_root: str,
                  checkpoint: str, keys: Sequence[str] = ("id",), order_by: str = "loaded_at",
                  max_files: int = 1, name: str = "stream_upsert",
                  partition_day_of: str | None = None):
    """Drain ``landing`` into a target, upserting each micro-batch on ``keys``.

    Copies of a key within a batch are reduced to its latest ``order_by`` row.
    With ``partition_day_of`` (a timestamp column fixed per key, such as the
    load time of identical event copies) the target is a
    :class:`PartitionedTable` and a batch rewrites only the days it touches,
    staged under its batch id so that a replay after a crash completes it.
    Otherwise the target is a :class:`SnapshotTable` committed per batch id.
    """
    if partition_day_of is not None:
        table = PartitionedTable(spark, target_root, f"{partition_day_of}_day",
                                 F.to_date(F.col(partition_day_of)),
                                 [f.name for f in schema.fields])
    else:
        table = SnapshotTable(spark, target_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        inc = latest_per_key(batch, list(keys), order_by)
        if isinstance(table, PartitionedTable):
            if table.exists():
                inc.persist()  # an upsert reads it for its days, its keys and its rows
                try:
                    table.upsert(inc, keys, stage_key=f"batch={batch_id}")
                finally:
                    inc.unpersist()
            else:
                table.create(inc)
            return
        if batch_id in table.versions():
            return
        merged = upsert(table.read(), inc, keys) if table.exists() else inc
        table.commit(merged, version=batch_id)

    _run(_landing_stream(spark, landing, schema, max_files), handle, checkpoint, name)
    return table


def stream_sync_latest(spark: SparkSession, landing: str, schema: StructType, target_root: str,
                       checkpoint: str, keys: Sequence[str], order_by: str = "loaded_at",
                       max_files: int = 1, name: str = "stream_sync",
                       partition_col: str | None = None):
    """Drain ``landing`` keeping, per key, the rows with the latest ``order_by`` (ties kept).

    A stored row is replaced only by a newer one, whatever the arrival order. Repeated rows all
    stay, in one micro-batch or in several: a replay is told by its batch id, not by its values.
    With ``partition_col`` (a key column, such as a report date) the target is
    a :class:`PartitionedTable` and a batch reads and rewrites only the
    partitions it touches; otherwise it is a :class:`SnapshotTable`.
    """
    if partition_col is not None:
        table = PartitionedTable(spark, target_root, partition_col, None,
                                 [f.name for f in schema.fields])
    else:
        table = SnapshotTable(spark, target_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if isinstance(table, PartitionedTable):
            table.upsert(batch, keys, stage_key=f"batch={batch_id}", merge=upsert_if_newer,
                         order_by=order_by, skip_stored=False)
            return
        if batch_id in table.versions():
            return
        current = table.read() if table.exists() else batch.where(F.lit(False))
        table.commit(upsert_if_newer(current, batch, keys, order_by, skip_stored=False), version=batch_id)

    _run(_landing_stream(spark, landing, schema, max_files), handle, checkpoint, name)
    return table


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store the rows of one micro-batch; a replay replaces just what it wrote before."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(root))


def stream_restate(spark: SparkSession, landing: str, schema: StructType, target_root: str,
                   checkpoint: str, max_files: int = 1,
                   name: str = "stream_restate") -> str:
    """Collect report deliveries as they land; :func:`read_restated` gives each date's newest.

    Every micro-batch stores its flattened rows below ``<target_root>/rows`` and the fetch days of
    its records, those with empty lists too, below ``<target_root>/deliveries``. Nothing stored is
    merged or read, so the result is the same for any order of arrival, any split of a delivery
    over batches and any replay. Rows with a NULL date are rejected.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_mediation(batch, parse_dates=True)
        reject_null(flat, "date")
        _write_batch(flat, f"{target_root}/rows", batch_id)
        _write_batch(batch.select(parse_day("date").alias("date"), day_of("fetched_at").alias("fetch_day")).distinct(),
                     f"{target_root}/deliveries", batch_id)

    _run(_landing_stream(spark, landing, schema, max_files), handle, checkpoint, name)
    return target_root


def read_restated(spark: SparkSession, target_root: str, schema: StructType) -> DataFrame | None:
    """The rows of every date's newest delivery, or None before anything has landed."""
    if not path_exists(spark, f"{target_root}/rows"):
        return None
    newest = (spark.read.schema("date date, fetch_day date, batch bigint").parquet(f"{target_root}/deliveries")
              .groupBy(F.col("date").alias("__date")).agg(F.max("fetch_day").alias("__fetch_day")))
    rows = spark.read.schema(StructType([*schema.fields]).add("batch", "long")).parquet(f"{target_root}/rows")
    return rows.join(newest, (F.col("date") == F.col("__date")) & (day_of("fetched_at") == F.col("__fetch_day")),
                     "left_semi").select(*schema.names)
