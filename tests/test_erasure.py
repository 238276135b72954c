"""Deletion requests over stored tables. All device ids are made up."""

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.loads import erasure
from cohortflow.loads.erasure import DeviceTable, erase_devices
from cohortflow.sinks.tables import replace_table

DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3), None]
ROWS = [(1, "ad-1", "dev-1", DAYS[0]), (2, None, "dev-1", DAYS[1]), (3, "AD-1", "dev-2", DAYS[1]),
        (4, None, None, DAYS[1]), (5, "ad-2", "dev-1", DAYS[3]), (6, "ad-2", "dev-3", DAYS[3]),
        (7, "ad-3", None, DAYS[2]), (7, "ad-3", None, DAYS[2])]
SCHEMA = "n int, advertising_id string, developer_device_id string, date date"


def test_a_stopped_run_goes_on_with_the_stored_ids(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    table = DeviceTable("events", f"{scratch_dir}/events", "date", "developer_device_id")
    requested = spark.createDataFrame([("ad-1",)], "advertising_id string")
    replace_table(rows, table.path, ["date"])
    erase_devices(spark, requested, [table], f"{scratch_dir}/ids")
    # As after a stop: the row that links ad-1 with dev-1 is gone, other rows of dev-1 are still there.
    replace_table(rows.where(F.col("n") > 1), table.path, ["date"])
    assert erase_devices(spark, requested, [table], f"{scratch_dir}/ids").count() == 2
    assert sorted(r["n"] for r in spark.read.parquet(table.path).collect()) == [3, 4, 6, 7, 7]


def test_rows_of_other_devices_are_not_shuffled(spark):
    rows = spark.range(0, 1_000, 1, 4).select(
        F.format_string("ad-%d", "id").alias("advertising_id"), F.format_string("dev-%d", "id").alias("developer_device_id"),
        F.lit(DAYS[0]).alias("date"), F.spark_partition_id().alias("part"))
    ids = spark.createDataFrame([("events", "advertising_id", "ad-1"), ("events", "developer_device_id", "dev-2")],
                                "table_name string, id_column string, id string")
    table = DeviceTable("events", "", "date", "developer_device_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = erasure._marked(rows, ids, table, "date").withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(marked) == 1_000
    assert {r["advertising_id"] for r in marked if r["is_erased"]} == {"ad-1", "ad-2"}
    assert sum(r["now"] != r["part"] for r in marked) < 10


def test_ids_that_share_a_place_in_the_filter_are_told_apart(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(erasure, "FILTER_WORDS", 1)
    rows = spark.range(500).select("id", F.format_string("ad-%d", "id").alias("advertising_id"),
                                   F.format_string("dev-%d", "id").alias("developer_device_id"), F.lit(DAYS[0]).alias("date"))
    table = DeviceTable("events", f"{scratch_dir}/events", "date", "developer_device_id")
    replace_table(rows, table.path, ["date"])
    requested = rows.where("id % 10 = 7").select("advertising_id")
    assert [tuple(r) for r in erase_devices(spark, requested, [table], f"{scratch_dir}/ids").collect()] == [("events", DAYS[0], 500, 50)]
    assert spark.read.parquet(table.path).where("id % 10 != 7").count() == spark.read.parquet(table.path).count() == 450
