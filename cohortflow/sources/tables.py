"""Named Parquet tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables replicated from the attribution store and landed from vendors.
SOURCE_TABLES = (
    "apps",
    "publisher_apps",
    "ad_networks",
    "campaigns",
    "device_events",
    "daily_ad_revenue",
    "reporting_metrics",
    "network_report",
    "user_ad_revenue",
    "mediation_report",
    "metric_series",
    "revenue_url_lists",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).device_events``.

    The data's days and timestamps are UTC, so opening a folder pins the
    session time zone to UTC.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        from cohortflow.session import use_utc
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
