"""Payload flattening, mediation metrics and quality profiles against expected-result SQL."""

import pytest

from cohortflow.plans import mediation, vendor
from cohortflow.plans import vendor_sql as sql
from cohortflow.sources.payloads import restrict_to_games


def test_restrict_to_even_games(spark, tables_dir, compare):
    series = spark.read.parquet(f"{tables_dir}/metric_series.parquet")
    rows = vendor.run_flatten_event_series(spark, tables_dir)
    compare(restrict_to_games(rows, vendor.even_game_ids(series)), sql.RESTRICT_TO_LISTED_GAMES_SQL)


def test_flatten_child_wins_and_empty_lists_drop(spark):
    from pyspark.sql import Row

    from cohortflow.sources.payloads import flatten_report
    rows = [Row(c="US", data=[Row(c=None, v=1)]), Row(c="BR", data=[])]
    df = spark.createDataFrame(rows, "c string, data array<struct<c:string, v:int>>")
    assert [tuple(r) for r in flatten_report(df).collect()] == [(None, 1)]


def test_shard_name_rules(spark):
    from pyspark.sql import functions as F

    from cohortflow.functions.columns import clean_app_name, shard_name
    df = spark.createDataFrame([("Sam's Big_Game", "2020-10-28", 0)], "n string, d string, p int")
    name = df.select(shard_name(F.col("d"), clean_app_name("n"), F.col("p"))).first()[0]
    assert name == "2020-10-28_Sams Big--Game_part0"
