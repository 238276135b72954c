"""Mediation ad metrics from the newest delivery of each report date.

Reports are fetched daily for the fetch day and the three days before, so a
date arrives up to four times with revised numbers. The newest delivery (the
latest fetch day among a date's records) is the truth; older deliveries of
the date are ignored, even for keys only they hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import as_date, day_of, parse_day
from cohortflow.operators.dedupe import latest_rows_per_key
from cohortflow.session import use_utc
from cohortflow.sources.payloads import flatten_report
from cohortflow.sources.tables import Tables

DIMENSIONS = ("date", "app_key", "country", "platform", "ad_units", "placement")
SUMMED = ("revenue", "impressions", "clicks", "completions", "ad_source_checks",
          "ad_source_responses", "active_users", "engaged_users", "sessions", "engaged_sessions")
#: The eleven ratios: (name, numerator, denominator, numerator factor).
RATIOS = (
    ("ecpm", "revenue", "impressions", 1000.0),
    ("engaged_users_rate", "engaged_users", "active_users", 1.0),
    ("impressions_per_engaged_user", "impressions", "engaged_users", 1.0),
    ("revenue_per_active_user", "revenue", "active_users", 1.0),
    ("revenue_per_engaged_user", "revenue", "engaged_users", 1.0),
    ("click_through_rate", "clicks", "impressions", 1.0),
    ("completion_rate", "completions", "impressions", 1.0),
    ("ad_source_availability_rate", "ad_source_responses", "ad_source_checks", 1.0),
    ("impressions_per_session", "impressions", "sessions", 1.0),
    ("impression_per_engaged_sessions", "impressions", "engaged_sessions", 1.0),
    ("sessions_per_active_user", "sessions", "active_users", 1.0),
)


def newest_delivery(records: DataFrame) -> DataFrame:
    """Records whose fetch day is the latest fetch day of their report date."""
    keyed = records.withColumn("__fetch_day", day_of("fetched_at"))
    return latest_rows_per_key(keyed, ["date"], "__fetch_day").drop("__fetch_day")


def flatten_mediation(records: DataFrame, parse_dates: bool = False) -> DataFrame:
    """Flattened mediation records, optionally with ``date`` parsed to a date."""
    flat = flatten_report(records)
    return flat.withColumn("date", parse_day("date")) if parse_dates else flat


def mediation_metrics(records: DataFrame) -> DataFrame:
    """Summed measures and their ratios per date, app, country, platform, ad unit and placement."""
    flat = flatten_mediation(newest_delivery(records), parse_dates=True)
    sums = flat.groupBy(*DIMENSIONS).agg(*[F.sum(m).alias(m) for m in SUMMED])
    ratios = [F.when(F.col(den) != 0, F.col(num) * F.lit(factor) / F.col(den)).alias(name)
              for name, num, den, factor in RATIOS]
    return sums.select("*", *ratios)


def increment_dates(increment: DataFrame) -> DataFrame:
    """Distinct report dates carried by an increment (records with empty lists included)."""
    return increment.select(parse_day("date").alias("date")).distinct()


def fetched_on(records: DataFrame, fetch_day) -> DataFrame:
    """The delivery fetched on ``fetch_day``."""
    return records.where(day_of("fetched_at") == as_date(fetch_day))


def lookback_from_latest(records: DataFrame, days: int = 3, date_col: str = "date") -> DataFrame:
    """One row: the window of ``days`` before the latest date present, and its interval text."""
    anchor = records.agg(F.max(parse_day(date_col)).alias("end_date"))
    start = F.date_sub(F.col("end_date"), days)
    fmt = "yyyy-MM-dd'T'00:00:00.000"
    return anchor.select(start.alias("start_date"), "end_date",
                         F.concat(F.date_format(start, fmt), F.lit("/"),
                                  F.date_format(F.col("end_date"), fmt)).alias("interval"))


def settling_profile(records: DataFrame) -> DataFrame:
    """How much of a date's final revenue its deliveries report, by days from the date to the fetch.

    A delivery is everything fetched on one day for a date; the latest is final. The share tells how
    long a restatement window has to be. Records without a valid date are left out.
    """
    revenue = F.aggregate("data", F.lit(0.0), lambda total, x: total + F.coalesce(x["revenue"], F.lit(0.0)))
    deliveries = (records.select(parse_day("date").alias("date"), day_of("fetched_at").alias("fetch_day"),
                                 F.coalesce(revenue, F.lit(0.0)).alias("revenue"))
                  .where("date IS NOT NULL").groupBy("date", "fetch_day").agg(F.sum("revenue").alias("revenue")))
    final = F.max_by("revenue", "fetch_day").over(Window.partitionBy("date"))  # a row for each fetch day
    return (deliveries.withColumn("final_revenue", final)
            .groupBy(F.datediff("fetch_day", "date").alias("days_after"))
            .agg(F.count(F.lit(1)).alias("dates"), F.sum("revenue").alias("revenue"), F.sum("final_revenue").alias("final_revenue"))
            .withColumn("settled_share", F.try_divide("revenue", "final_revenue")))


# ---------------------------------------------------------------- runners

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, tables_dir).mediation_report


def run_mediation_metrics(spark, tables_dir):
    return mediation_metrics(_records(spark, tables_dir))


def run_flatten_mediation_report(spark, tables_dir):
    return flatten_mediation(_records(spark, tables_dir))


def run_increment_dates(spark, tables_dir, fetch_day=dt.date(2024, 5, 20)):
    return increment_dates(fetched_on(_records(spark, tables_dir), fetch_day))


def run_lookback_from_latest(spark, tables_dir):
    return lookback_from_latest(_records(spark, tables_dir))


def run_mediation_settling_profile(spark, tables_dir):
    return settling_profile(_records(spark, tables_dir))
