"""File sources and sinks: gzip CSV shards, schema-bound appends, whole-schema copies."""

import gzip
import os

import pytest
from cohortflow.loads.shards import load_revenue_shards, read_csv_shards
from cohortflow.sources.files import append_files


def test_csv_shards_keep_their_names(spark, scratch_dir):
    # shard files made up for the test: names with spaces, '+' and '%'
    names = ["2024-03-01_Sams Big--Game_part0", "2024-03-02_A+B Quest%_part1"]
    for n in names:
        with gzip.open(os.path.join(scratch_dir, n + ".csv.gz"), "wt") as f:
            f.write("advertising_id,revenue\nabc,1.5\n,2.0\n")
    df = read_csv_shards(spark, scratch_dir, "advertising_id string, revenue double")
    assert sorted({r[0] for r in df.select("shard_name").collect()}) == names
    assert df.count() == 4


def test_csv_shards_fail_on_a_reordered_header(spark, scratch_dir):
    with gzip.open(os.path.join(scratch_dir, "2024-03-01_X_part0.csv.gz"), "wt") as f:
        f.write("revenue,advertising_id\n1.5,abc\n")
    with pytest.raises(Exception):
        read_csv_shards(spark, scratch_dir, "advertising_id string, revenue double").collect()


def test_shard_reload_replaces_whole_date_and_app(spark, scratch_dir):
    schema = "shard_name string, advertising_id string, revenue double"
    first = spark.createDataFrame([("2024-03-01_G_part0", "a", 1.0), ("2024-03-01_G_part1", "b", 2.0),
                                   ("2024-03-02_G_part0", "c", 3.0)], schema)
    load_revenue_shards(spark, first, scratch_dir)
    again = spark.createDataFrame([("2024-03-01_G_part0", "a", 5.0)], schema)
    out = load_revenue_shards(spark, again, scratch_dir)
    got = sorted((r["table_id"], r["revenue"]) for r in out.collect())
    assert got == [("2024-03-01_G_part0", 5.0), ("2024-03-02_G_part0", 3.0)]


def test_app_keys_of_shards_stay_as_they_are(spark, scratch_dir):
    keys = ["", "007", "a b:c", "é%"]
    rows = spark.createDataFrame([(f"2024-03-01_{k}_part0", 1.0) for k in keys], "shard_name string, revenue double")
    assert sorted(r["appkey"] for r in load_revenue_shards(spark, rows, scratch_dir).collect()) == sorted(keys)


def test_append_fails_on_malformed_rows(spark, scratch_dir):
    target = os.path.join(scratch_dir, "target")
    spark.createDataFrame([(1, 10)], "id bigint, revenue bigint").write.parquet(target)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "part.csv"), "w") as f:
        f.write("id,revenue\n2,20\n3,not-a-number\n")
    with pytest.raises(Exception):
        append_files(spark, landing, target)
    assert spark.read.parquet(target).count() == 1
    with open(os.path.join(landing, "part.csv"), "w") as f:
        f.write("id,revenue\n2,20\n3,\n")
    assert append_files(spark, landing, target) == 2
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == \
        [(1, 10), (2, 20), (3, None)]
