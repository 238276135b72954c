"""Flatten landed vendor payloads into flat tables.

Vendor answers land as nested records: a mediation report record holds its
dimension fields plus a ``data`` list of measure structs; an analytics time
series holds a ``result`` list of ``{timestamp, event | result}`` elements; a
URL list answer holds the per-device revenue file URLs of one app and day.
Flattening is ``explode``/``inline`` over the list column, which runs per
row inside the scan stage and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortflow.functions.columns import clean_app_name, parse_day, shard_name, snake_case
from cohortflow.operators.dedupe import latest_per_key


def flatten_report(records: DataFrame, list_col: str = "data",
                   rename=snake_case) -> DataFrame:
    """One row per element of ``list_col`` with the record's other fields repeated.

    Field names come from the schema (nothing about the vendor's measures is
    hard-coded). An element field with the same name as a record field wins.
    Empty or NULL lists give no row. Names are passed through ``rename``.
    """
    element = records.schema[list_col].dataType
    if not isinstance(element, ArrayType) or not isinstance(element.elementType, StructType):
        raise TypeError(f"{list_col} must be a list of structs")
    inner = [f.name for f in element.elementType.fields]
    outer = [c for c in records.columns if c != list_col and c not in inner]
    exploded = records.select(*outer, F.explode(F.col(list_col)).alias("__e"))
    return exploded.select(*[F.col(c).alias(rename(c)) for c in outer],
                           *[F.col(f"__e.{c}").alias(rename(c)) for c in inner])


def _series_elements(series: DataFrame, payload: str, keep: list[str]) -> DataFrame:
    exploded = series.select(*keep, F.explode(F.col("result")).alias("__e"))
    ts = F.col("__e.timestamp")
    return exploded.select(*keep, ts.alias("timestamp"),
                           parse_day(F.substring(ts, 1, 10)).alias("date"),
                           F.col(f"__e.{payload}.country_code").alias("country_code"),
                           F.col(f"__e.{payload}.game_id").alias("game_id"),
                           F.col(f"__e.{payload}.value").alias("value"))


def flatten_event_series(series: DataFrame, metrics=("new_users", "session_unique")) -> DataFrame:
    """New-user and session series: one row per element, the outer timestamp winning."""
    rows = series.where(F.col("metric").isin(*metrics))
    return _series_elements(rows, "event", ["fetched_at", "metric"])


def flatten_retention_series(series: DataFrame, metric: str = "retention_retro") -> DataFrame:
    """Day-N retention series stacked over horizons, tagged with ``since_days_ago``."""
    rows = series.where(F.col("metric") == metric)
    return _series_elements(rows, "result", ["fetched_at", "since_days_ago"])


def series_game_ids(series: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct game ids of any series element dated ``first_day``..``last_day``."""
    from cohortflow.functions.columns import as_date
    ex = series.select(F.explode(F.col("result")).alias("__e"))
    day = parse_day(F.substring(F.col("__e.timestamp"), 1, 10))
    ids = ex.where(day.between(as_date(first_day), as_date(last_day))).select(
        F.explode(F.array(F.col("__e.event.game_id"), F.col("__e.result.game_id"))).alias("game_id"))
    return ids.where(F.col("game_id").isNotNull()).distinct()


def restrict_to_games(rows: DataFrame, games: DataFrame, key: str = "game_id") -> DataFrame:
    """Keep rows whose ``key`` is among ``games``' ids (semi-join; NULL ids drop)."""
    return rows.join(games.select(F.col(key).alias("__g")).distinct(),
                     F.col(key) == F.col("__g"), "left_semi")


def app_catalog(url_lists: DataFrame) -> DataFrame:
    """Distinct (app key, raw app name) pairs."""
    return url_lists.select("app_key", "app_name").distinct()


def shard_manifest(url_lists: DataFrame) -> DataFrame:
    """One row per revenue file URL of the latest answer per app and report day.

    ``part`` is the zero-based position in the list, ``clean_name`` the app
    name made safe for file names and ``shard_name`` the shard's table name.
    NULL or empty lists give no row.
    """
    latest = latest_per_key(url_lists, ["app_key", "report_date"], "fetched_at")
    parts = latest.select("app_key", "app_name", "report_date",
                          F.posexplode(F.col("urls")).alias("part", "url"))
    clean = clean_app_name("app_name")
    return parts.select("app_key", "app_name", clean.alias("clean_name"),
                        parse_day("report_date").alias("report_date"),
                        F.col("part").cast("int").alias("part"), "url",
                        shard_name(F.col("report_date"), clean, F.col("part")).alias("shard_name"))


def with_shard_fields(rows: DataFrame, name_col: str = "shard_name") -> DataFrame:
    """Add ``table_id``, ``dataset_date`` and ``appkey`` parsed from each shard name.

    ``dataset_date`` is the first ``_``-separated field as a date (NULL if it is
    not one); ``appkey`` the second field, kept opaque (NULL if absent).
    """
    parts = F.split(F.col(name_col), "_")
    return rows.select("*", F.col(name_col).alias("table_id"),
                       parse_day(F.get(parts, 0)).alias("dataset_date"),
                       F.get(parts, 1).alias("appkey"))
