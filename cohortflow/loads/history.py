"""The past of replicated tables, read from the rows' own load times: daily loads and earlier versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.session import run_dir
from cohortflow.sinks.tables import replace_table
from cohortflow.sources.tables import Tables


def daily_load_report(source: DataFrame, table_name: str, keys: Sequence[str], cursor: str = "loaded_at") -> DataFrame:
    """``table_name, load_date, rows_extracted, keys_inserted, keys_updated, target_keys`` for each load day.

    A day's load upserts every row whose ``cursor`` falls on it. A key is inserted on the first day that
    brings it and updated on every later one; repeats within a day count once. NULL key parts equal each
    other. ``target_keys`` is the size of the target after the day, the sum of all keys inserted so far.
    Rows without a cursor value are never loaded.
    """
    # Repeats of a key are combined before the shuffle, so a key has at most one row for each day.
    daily = (source.where(F.col(cursor).isNotNull())
             .groupBy(*keys, F.to_date(cursor).alias("load_date")).agg(F.count(F.lit(1)).alias("rows")))
    known_since = F.min("load_date").over(Window.partitionBy(*keys))
    first = F.col("load_date") == F.col("known_since")
    report = (daily.withColumn("known_since", known_since).groupBy("load_date")
              .agg(F.sum("rows").alias("rows_extracted"), F.count_if(first).alias("keys_inserted"),
                   F.count_if(~first).alias("keys_updated")))
    so_far = Window.partitionBy("table_name").orderBy("load_date")  # a row for each day
    return (report.withColumn("table_name", F.lit(table_name))
            .select("table_name", "load_date", "rows_extracted", "keys_inserted", "keys_updated",
                    F.sum("keys_inserted").over(so_far).alias("target_keys")))


def versions(source: DataFrame, key: str, values: Sequence[str], cursor: str = "loaded_at") -> DataFrame:
    """``key``, ``values``, ``valid_from`` and ``valid_to`` of every version that a change feed delivered.

    A delivery that repeats the values before it is no new version; NULLs equal each other. The last
    version has no ``valid_to``. For any time, the versions valid then are the latest rows loaded by then.
    """
    in_order = Window.partitionBy(key).orderBy(cursor)  # a key's deliveries, never the rows of many keys
    now = F.struct(*values)
    changed = ~F.coalesce(F.lag(now).over(in_order).eqNullSafe(now), F.lit(False))
    return (source.select(key, *values, cursor).where(F.col(cursor).isNotNull()).distinct()
            .withColumn("changed", changed).where("changed")
            .select(key, *values, F.col(cursor).alias("valid_from"), F.lead(cursor).over(in_order).alias("valid_to")))


def run_ad_revenue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of restated ad revenue and read it back."""
    path = run_dir(spark, "ad-revenue-history")
    feed = Tables(spark, tables_dir).daily_ad_revenue
    replace_table(versions(feed, "id", ["date", "publisher_app_id", "country", "revenue"]), path)
    return spark.read.parquet(path)
