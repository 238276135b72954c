"""Restatement loads: replace the trailing days of a report in its target.

Targets are Parquet tables partitioned by date. Replacing the dates an
increment carries is a dynamic partition overwrite: one write job that
touches only those date partitions and never reads the target, so its cost
follows the increment, not the table. NULL dates are rejected first (they
would land in, and replace, a NULL partition).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from cohortflow.functions.columns import day_of
from cohortflow.operators.dedupe import latest_rows_per_key
from cohortflow.operators.increments import in_days, trailing_days
from cohortflow.operators.merge import reject_null
from cohortflow.plans.mediation import fetched_on, flatten_mediation
from cohortflow.sinks.tables import path_exists, replace_partitions
from cohortflow.sources.payloads import flatten_event_series, flatten_retention_series

SERIES_TARGETS = (("new_users_data", "new_users"), ("session_data", "session_unique"))
RETENTION_TARGET = "retention_retro_data"


def replace_date_partitions(increment: DataFrame, root: str,
                            partition_by: Sequence[str] = ("date",),
                            date_col: str = "date") -> None:
    """Replace, in one write, every partition of ``root`` that ``increment`` carries.

    Rows with a NULL ``date_col`` are rejected; other partition columns may be
    NULL (they form their own partition).
    """
    reject_null(increment, date_col)
    replace_partitions(increment, root, list(partition_by))


def read_partitioned(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a date-partitioned target back with its columns in ``schema`` order and types."""
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*schema.names)


def mediation_increment(records: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Flattened delivery fetched on ``as_of``, limited to its trailing window of dates."""
    first, last = trailing_days(as_of, lookback_days)
    flat = flatten_mediation(fetched_on(records, last), parse_dates=True)
    return flat.where(in_days("date", first, last))


def restate_mediation(spark: SparkSession, records: DataFrame, root: str, as_of,
                      lookback_days: int = 3) -> DataFrame:
    """Daily restatement of the mediation report; returns the target afterwards."""
    inc = mediation_increment(records, as_of, lookback_days)
    schema = inc.schema
    replace_date_partitions(inc, root)
    return read_partitioned(spark, root, schema)


def newest_fetch_rows(flat: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flattened rows from the latest fetch day carrying each key (such as a date)."""
    keyed = flat.withColumn("__fetch_day", day_of("fetched_at"))
    return latest_rows_per_key(keyed, list(keys), "__fetch_day").drop("__fetch_day")


def series_rows(series: DataFrame) -> DataFrame:
    """All dated elements of the landed time series as rows of their targets, with the day they were fetched.

    ``target, date, timestamp, country_code, game_id, since_days_ago, value, fetch_day``;
    ``since_days_ago`` is NULL outside retention.
    """
    columns = ["timestamp", "country_code", "game_id", "since_days_ago", F.col("value").cast("double").alias("value"),
               day_of("fetched_at").alias("fetch_day")]
    target = F.element_at(F.create_map(*[F.lit(x) for target, metric in SERIES_TARGETS for x in (metric, target)]), F.col("metric"))
    events = flatten_event_series(series).withColumn("since_days_ago", F.lit(None).cast("int")).select(target.alias("target"), "date", *columns)
    retention = flatten_retention_series(series).select(F.lit(RETENTION_TARGET).alias("target"), "date", *columns)
    return events.unionByName(retention).where("date IS NOT NULL")


class SeriesTargets:
    """The three targets of the analytics time series below ``root``, each partitioned by date."""

    names = (*[target for target, _ in SERIES_TARGETS], RETENTION_TARGET)
    schema = StructType([StructField(name, kind) for name, kind in (
        ("date", DateType()), ("timestamp", StringType()), ("country_code", StringType()), ("game_id", LongType()),
        ("since_days_ago", IntegerType()), ("value", DoubleType()))])

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def replace(self, rows: DataFrame) -> None:
        """Replace in every target the dates that its own ``rows`` carry; other dates are not written."""
        for name in self.names:
            replace_date_partitions(rows.where(F.col("target") == name).select(*self.schema.names), f"{self.root}/{name}")

    def restate_latest_fetch(self, series: DataFrame, lookback_days: int = 3) -> None:
        """Take only the latest fetch, and of it the last days: up to ``lookback_days`` before its newest date."""
        newest = series.agg(F.max(day_of("fetched_at"))).first()[0]
        rows = series_rows(fetched_on(series, newest)) if newest else series_rows(series)
        last = rows.agg(F.max("date")).first()[0]
        if last is not None:
            self.replace(rows.where(in_days("date", *trailing_days(last, lookback_days))))

    def read(self) -> DataFrame:
        """All rows of the three targets, with the ``target`` they belong to."""
        parts = [read_partitioned(self.spark, f"{self.root}/{name}", self.schema).select(F.lit(name).alias("target"), "*")
                 for name in self.names if path_exists(self.spark, f"{self.root}/{name}")]
        empty = self.spark.createDataFrame([], StructType([StructField("target", StringType()), *self.schema.fields]))
        return reduce(DataFrame.unionByName, parts, empty)


def restate_metric_series(spark: SparkSession, series: DataFrame, root: str) -> DataFrame:
    """Load the landed time series into three date-partitioned targets.

    For every target, horizon and date the rows of the newest fetch carrying
    that date replace what the target held. Returns the union of the three
    targets with a ``target`` column.
    """
    parts = []
    events = flatten_event_series(series)
    for target, metric in SERIES_TARGETS:
        rows = events.where(F.col("metric") == metric)
        current = newest_fetch_rows(rows, ["date"])
        out = current.select("date", "timestamp", "country_code", "game_id",
                             F.col("value").cast("double").alias("value"))
        replace_date_partitions(out, f"{root}/{target}")
        parts.append((target, out.schema))
    retention = flatten_retention_series(series)
    current = newest_fetch_rows(retention, ["since_days_ago", "date"])
    out = current.select("since_days_ago", "date", "timestamp", "country_code", "game_id", "value")
    replace_date_partitions(out, f"{root}/{RETENTION_TARGET}", ("since_days_ago", "date"))
    parts.append((RETENTION_TARGET, out.schema))

    result = None
    for target, schema in parts:
        path = f"{root}/{target}"
        if not path_exists(spark, path):
            continue
        df = read_partitioned(spark, path, schema)
        since = F.col("since_days_ago") if "since_days_ago" in df.columns else F.lit(None).cast("int")
        df = df.select(F.lit(target).alias("target"), "date", "timestamp", "country_code",
                       "game_id", since.alias("since_days_ago"), "value")
        result = df if result is None else result.unionByName(df)
    return result
