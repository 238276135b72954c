"""Runners over the landed vendor payloads: series, catalogues and shard listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import use_utc
from cohortflow.sources import payloads
from cohortflow.sources.tables import Tables


def scan_revenue_shards(user_ad_revenue: DataFrame) -> DataFrame:
    """All revenue shard rows with table id, report date and app key from the shard name."""
    return payloads.with_shard_fields(user_ad_revenue.select("shard_name", "advertising_id", "revenue"))


def run_flatten_event_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return payloads.flatten_event_series(Tables(spark, tables_dir).metric_series)


def run_flatten_retention_series(spark, tables_dir):
    use_utc(spark)
    return payloads.flatten_retention_series(Tables(spark, tables_dir).metric_series)


def run_game_catalog(spark, tables_dir, first_day=dt.date(2024, 5, 1), last_day=dt.date(2024, 5, 31)):
    return payloads.series_game_ids(Tables(spark, tables_dir).metric_series, first_day, last_day)


def run_app_catalog(spark, tables_dir):
    return payloads.app_catalog(Tables(spark, tables_dir).revenue_url_lists)


def run_shard_manifest(spark, tables_dir):
    use_utc(spark)
    return payloads.shard_manifest(Tables(spark, tables_dir).revenue_url_lists)


def run_scan_revenue_shards(spark, tables_dir):
    return scan_revenue_shards(Tables(spark, tables_dir).user_ad_revenue)


def even_game_ids(series: DataFrame) -> DataFrame:
    """Game ids of the series that are even numbers."""
    flat = payloads.flatten_event_series(series)
    return flat.select("game_id").where(F.col("game_id") % 2 == 0).distinct()
