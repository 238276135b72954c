"""Streaming loads over small landed files made up for the test."""

import datetime as dt
import os

from pyspark.sql import Row

from cohortflow.plans.mediation import flatten_mediation
from cohortflow.sinks.tables import PartitionedTable
from cohortflow.streaming.replication import (read_restated, stream_restate,
                                              stream_sync_latest, stream_upsert)

REPORT_SCHEMA = ("fetched_at timestamp, date string, appKey string, appName string, country string, "
                 "platform string, adUnits string, placement string, "
                 "data array<struct<revenue:double, impressions:bigint>>")


def _record(fetch_day, date, revenue):
    return Row(fetched_at=dt.datetime(2024, 5, fetch_day, 6), date=date, appKey="k", appName="n",
               country="US", platform="ios", adUnits="Banner", placement=None,
               data=[Row(revenue=revenue, impressions=10)])


def test_newest_delivery_wins_even_when_older_arrives_late(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    newer = spark.createDataFrame([_record(20, "2024-05-18", 5.0), _record(20, "2024-05-19", 6.0)],
                                  REPORT_SCHEMA)
    older = spark.createDataFrame([_record(19, "2024-05-18", 1.0), _record(19, "2024-05-16", 2.0)],
                                  REPORT_SCHEMA)
    newer.coalesce(1).write.mode("append").parquet(landing)
    kwargs = dict(target_root=os.path.join(scratch_dir, "t"),
                  checkpoint=os.path.join(scratch_dir, "cp"))
    data_root = stream_restate(spark, landing, newer.schema, **kwargs)
    older.coalesce(1).write.mode("append").parquet(landing)
    stream_restate(spark, landing, newer.schema, **kwargs)
    schema = flatten_mediation(newer, parse_dates=True).schema
    got = sorted((str(r["date"]), r["revenue"]) for r in read_restated(spark, data_root, schema).collect())
    assert got == [("2024-05-16", 2.0), ("2024-05-18", 5.0), ("2024-05-19", 6.0)]


def test_split_and_empty_deliveries(spark, scratch_dir):
    split = [_record(20, "2024-05-18", 5.0), _record(20, "2024-05-18", 5.0), _record(20, "2024-05-17", 3.0)]
    emptied = _record(21, "2024-05-17", 0.0).asDict()
    emptied["data"] = []
    for files in (1, 4):
        landing = os.path.join(scratch_dir, f"landing{files}")
        for row in [*split, emptied]:  # each in a file of its own
            spark.createDataFrame([row], REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        schema = spark.read.parquet(landing).schema
        root = stream_restate(spark, landing, schema, os.path.join(scratch_dir, f"t{files}"),
                              os.path.join(scratch_dir, f"cp{files}"), max_files=files)
        flat = flatten_mediation(spark.read.parquet(landing), parse_dates=True).schema
        got = [(str(r["date"]), r["revenue"]) for r in read_restated(spark, root, flat).collect()]
        assert got == [("2024-05-18", 5.0)] * 2, "the newest delivery of the 17th has no rows"


def test_stream_upsert_resumes_and_keeps_one_row_per_id(spark, scratch_dir):
    schema = "id bigint, loaded_at timestamp, v string"
    landing = os.path.join(scratch_dir, "landing")
    t0 = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, t0, "a"), (2, t0, "b"), (2, t0, "b")], schema)
    first.coalesce(1).write.parquet(landing)
    kwargs = dict(target_root=os.path.join(scratch_dir, "t"), checkpoint=os.path.join(scratch_dir, "cp"))
    stream_upsert(spark, landing, first.schema, **kwargs)
    later = spark.createDataFrame([(2, t0 + dt.timedelta(hours=1), "b2"), (3, t0, "c")], schema)
    later.coalesce(1).write.mode("append").parquet(landing)
    table = stream_upsert(spark, landing, first.schema, **kwargs)
    assert sorted((r["id"], r["v"]) for r in table.read().collect()) == [(1, "a"), (2, "b2"), (3, "c")]


def test_stream_upsert_computes_a_batch_once(spark, scratch_dir, monkeypatch):
    batches = []
    upsert = PartitionedTable.upsert

    def watched(table, increment, *args, **kwargs):
        batches.append((increment, increment.storageLevel.useMemory))
        return upsert(table, increment, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "upsert", watched)
    landing = os.path.join(scratch_dir, "landing")
    rows = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), "a") for i in range(3)],
                                 "id bigint, loaded_at timestamp, v string")
    for i in range(3):
        rows.where(rows["id"] == i).coalesce(1).write.mode("append").parquet(landing)
    table = stream_upsert(spark, landing, rows.schema, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "cp"),
                          partition_day_of="loaded_at")
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2]
    assert [kept for _, kept in batches] == [True, True], "the first batch creates the table"
    assert not any(increment.storageLevel.useMemory for increment, _ in batches), "kept after its upsert"


def test_stream_sync_keeps_latest_whatever_the_order(spark, scratch_dir):
    schema = "k string, loaded_at timestamp, v int"
    landing = os.path.join(scratch_dir, "landing")
    t0 = dt.datetime(2024, 1, 1)
    newer = spark.createDataFrame([("a", t0 + dt.timedelta(days=2), 2), (None, t0, 7)], schema)
    older = spark.createDataFrame([("a", t0, 1), (None, t0, 8)], schema)
    kwargs = dict(target_root=os.path.join(scratch_dir, "t"), checkpoint=os.path.join(scratch_dir, "cp"),
                  keys=["k"])
    newer.coalesce(1).write.parquet(landing)
    stream_sync_latest(spark, landing, newer.schema, **kwargs)
    older.coalesce(1).write.mode("append").parquet(landing)
    table = stream_sync_latest(spark, landing, newer.schema, **kwargs)
    assert sorted((str(r["k"]), r["v"]) for r in table.read().collect()) == \
        [("None", 7), ("None", 8), ("a", 2)]


def test_partitioned_upsert_replay_finishes_an_interrupted_copy(spark, scratch_dir, monkeypatch):
    from pyspark.sql import functions as F

    from cohortflow.sinks import tables
    schema = "id bigint, loaded_at timestamp, v string"
    t0 = dt.datetime(2024, 1, 1, 5)
    table = tables.PartitionedTable(spark, os.path.join(scratch_dir, "t"), "loaded_at_day",
                                    F.to_date("loaded_at"), ["id", "loaded_at", "v"])
    table.create(spark.createDataFrame([(1, t0, "a"), (2, t0, "b")], schema))
    inc = spark.createDataFrame([(2, t0, "b2"), (3, t0 + dt.timedelta(days=1), "c")], schema)

    real = tables.replace_partitions
    calls = {"n": 0}

    def crash_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("executor lost while copying")  # made-up failure for the test
        return real(*args, **kwargs)

    monkeypatch.setattr(tables, "replace_partitions", crash_once)
    try:
        table.upsert(inc, ["id"], stage_key="batch=7")
    except RuntimeError:
        pass
    assert os.path.exists(os.path.join(scratch_dir, "t", "_staging", "batch=7", "_SUCCESS"))
    table.upsert(inc, ["id"], stage_key="batch=7")
    assert sorted((r["id"], r["v"]) for r in table.read().collect()) == [(1, "a"), (2, "b2"), (3, "c")]
    assert not os.path.exists(os.path.join(scratch_dir, "t", "_staging", "batch=7"))


def test_stream_sync_into_date_partitions(spark, scratch_dir):
    schema = "date date, k string, loaded_at timestamp, v int"
    landing = os.path.join(scratch_dir, "landing")
    d, t0 = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)
    newer = spark.createDataFrame([(d, "a", t0 + dt.timedelta(days=2), 2), (d, None, t0, 7)], schema)
    older = spark.createDataFrame([(d, "a", t0, 1), (d, None, t0, 8),
                                   (d + dt.timedelta(days=1), "b", t0, 3)], schema)
    kwargs = dict(target_root=os.path.join(scratch_dir, "t"), checkpoint=os.path.join(scratch_dir, "cp"),
                  keys=["date", "k"], partition_col="date")
    newer.coalesce(1).write.parquet(landing)
    stream_sync_latest(spark, landing, newer.schema, **kwargs)
    older.coalesce(1).write.mode("append").parquet(landing)
    table = stream_sync_latest(spark, landing, newer.schema, **kwargs)
    assert table.read().columns == ["date", "k", "loaded_at", "v"]
    assert sorted((str(r["k"]), r["v"]) for r in table.read().collect()) == \
        [("None", 7), ("None", 8), ("a", 2), ("b", 3)]


def test_repeated_rows_stay_however_files_are_batched_and_a_replay_adds_none(spark, scratch_dir):
    from cohortflow.operators.merge import upsert_if_newer
    schema = "date date, k string, loaded_at timestamp, v int"
    row = (dt.date(2024, 1, 1), "a", dt.datetime(2024, 1, 2), 1)
    batch = spark.createDataFrame([row], schema)
    landing = os.path.join(scratch_dir, "landing")
    for _ in range(2):
        batch.coalesce(1).write.mode("append").parquet(landing)
    for files in (1, 2):
        for partition in ("date", None):
            name = f"{files}-{partition}"
            table = stream_sync_latest(spark, landing, batch.schema, os.path.join(scratch_dir, "t" + name),
                                       os.path.join(scratch_dir, "cp" + name), ["date", "k"],
                                       max_files=files, partition_col=partition)
            assert [tuple(r) for r in table.read().collect()] == [row, row]
            if partition:
                table.upsert(batch, ["date", "k"], stage_key="batch=0", merge=upsert_if_newer,
                             order_by="loaded_at", skip_stored=False)
                assert table.read().count() == 2
