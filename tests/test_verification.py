"""Load reports, comparisons of copies, raw answers and shard gaps, worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from cohortflow.loads.history import daily_load_report
from cohortflow.loads.restatement import SeriesTargets, series_rows
from cohortflow.operators.compare import compare_by_day, differing_days
from cohortflow.sinks.tables import PartitionedTable
from cohortflow.sources.files import read_json_answers


def at(day, hour=0):
    return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)


def test_load_report_counts_keys_once_a_day(spark):
    rows = [("a", None, at(1)), ("a", None, at(1, 5)), ("b", 1, at(1)), ("a", None, at(3)), ("c", 1, at(3)), ("d", 1, None)]
    report = daily_load_report(spark.createDataFrame(rows, "k string, n int, loaded_at timestamp"), "t", ["k", "n"])
    assert sorted(map(tuple, report.collect())) == [("t", at(1).date(), 3, 2, 0, 2), ("t", at(3).date(), 2, 1, 1, 3)]


def test_compare_finds_rows_without_an_equal(spark):
    schema = "id int, date date, text string, other string, revenue bigint"
    d1, d2, d3, d4 = (at(d).date() for d in (1, 2, 3, 4))
    source = [(1, d1, "x", None, 5), (2, d2, "new", "", 7), (3, d2, "same", "", 1), (4, d3, "only", "", None), (6, d4, "again", "", 2)]
    target = [(6, d4, "again", "", 2), (6, d4, "again", "", 2), (3, d2, "same", "", 1), (2, d2, "old", "", 4), (1, d1, None, "x", 5)]
    source, target = (spark.createDataFrame(rows, schema) for rows in (source, target))
    assert {r[0] for r in differing_days(source, target).collect()} == {d1, d2, d3, d4}
    # A NULL that moved to another column differs; a row that one side repeats has an equal.
    assert sorted(map(tuple, compare_by_day(source, target.select(*reversed(target.columns)), "revenue").collect())) == [
        (d1, 1, 1, 1, 1, 0), (d2, 2, 2, 1, 1, 3), (d3, 1, 0, 1, 0, 0)]
    assert compare_by_day(source, source.repartition(3), "revenue").count() == 0


RECORD = "appKey string, note string, data array<struct<revenue: double, clicks: bigint>>"


def land(spark, folder, *answers):
    """Answers made up for the test, as a vendor would send them."""
    spark.createDataFrame([(a, "2024-05-01") for a in answers], "value string, fetch_date string").write.partitionBy("fetch_date").text(folder)


def test_json_answers_keep_texts_and_types(spark, scratch_dir):
    record = spark.createDataFrame([], RECORD).schema
    note = ' "quoted" \\ é😀\r\n  '
    land(spark, f"{scratch_dir}/good", json.dumps([{"appKey": "007", "note": note, "data": [{"revenue": 0.1, "clicks": 2**53 + 1}]}]),
         "[]", '[{"appKey": "1", "data": null, "unknown": 3}]')
    rows = read_json_answers(spark, f"{scratch_dir}/good", record)
    assert rows.columns == ["appKey", "note", "data", "fetch_date"]
    assert sorted(rows.collect()) == [("007", note, [(0.1, 2**53 + 1)], at(1).date()), ("1", None, None, at(1).date())]


@pytest.mark.parametrize("answer", ['[{"appKey": "a"', "", "null", '{"appKey": "a"}', "<html>error</html>", '[{"appKey": "a", "data": 5}]'])
def test_json_answers_that_do_not_fit_fail(spark, scratch_dir, answer):
    land(spark, f"{scratch_dir}/bad", '[{"appKey": "fine"}]', answer)
    with pytest.raises(Exception):
        read_json_answers(spark, f"{scratch_dir}/bad", spark.createDataFrame([], RECORD).schema).collect()


def test_series_window_leaves_other_days_alone(spark, scratch_dir):
    element = "struct<country_code: string, game_id: bigint, value: {}>"
    schema = ("fetched_at timestamp, metric string, since_days_ago int, result array<struct<timestamp: string, "
              f"event: {element.format('bigint')}, result: {element.format('double')}>>")

    def fetch(day, metric, values, since=None):
        events = metric != "retention_retro"
        return (at(day, 6), metric, since, [(f"2024-05-{d:02}T00:00", ("US", 1, v) if events else None, None if events else ("US", 1, v))
                                            for d, v in values.items()])

    series = spark.createDataFrame([
        fetch(9, "new_users", {3: 1, 8: 1}), fetch(9, "retention_retro", {8: 0.5}, 1), fetch(9, "retention_retro", {8: 0.7}, 7),
        fetch(10, "new_users", {3: 9, 8: 2, 9: 2}), fetch(10, "retention_retro", {8: 0.6}, 1)], schema)
    targets = SeriesTargets(spark, scratch_dir)
    assert targets.read().count() == 0
    targets.replace(series_rows(series.where(F.col("fetched_at") < at(10).replace(tzinfo=None))))
    targets.restate_latest_fetch(series)
    got = {(r["target"], r["date"].day, r["since_days_ago"], r["value"]) for r in targets.read().collect()}
    assert got == {("new_users_data", 3, None, 1), ("new_users_data", 8, None, 2), ("new_users_data", 9, None, 2),
                   ("retention_retro_data", 8, 1, 0.6)}
