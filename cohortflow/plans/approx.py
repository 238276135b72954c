"""Approximate dashboards: sketch-based distinct counts and quantiles.

Exact distinct counts need every (group, value) pair shuffled; these use
Apache DataSketches HLL sketches (``hll_sketch_agg``) and Greenwald-Khanna
quantile summaries (``percentile_approx``), which aggregate partially on the
map side, so the shuffle carries one sketch per group and task instead of
the values. HLL sketches start in exact list and set modes and only switch
to the compact HLL array for large groups, which keeps small groups exact
and cheap. Sketches are mergeable: ``daily_device_sketches`` stores them per
day so weekly or monthly dashboards union them without rescanning events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import day_of, device_key, is_open
from cohortflow.plans.engagement import counted_purchases
from cohortflow.session import use_utc
from cohortflow.sources.tables import Tables

#: log2 of the HLL sketch size: relative standard error is about 1.04 / sqrt(2**lg_k)
#: (0.8% at 14, 0.4% at 16).
DAU_LG_K = 14
DEVICES_LG_K = 16
#: Accuracy of the quantile summaries (relative rank error is 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def daily_device_sketches(device_events: DataFrame, lg_k: int = DAU_LG_K) -> DataFrame:
    """One mergeable HLL sketch of the opening devices per day, app and country."""
    return (device_events.where(is_open())
            .groupBy(day_of("created_at").alias("date"), "app_id", "country")
            .agg(F.hll_sketch_agg(device_key(), lg_k).alias("devices_sketch")))


def rollup_active_devices(sketches: DataFrame, *keys: str) -> DataFrame:
    """Estimated distinct devices over any coarser grain of the daily sketches."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices_sketch", True)).cast("double")
        .alias("devices_estimate"))


def approx_daily_active_users(device_events: DataFrame, lg_k: int = DAU_LG_K) -> DataFrame:
    """Estimated distinct devices that opened each app, per day and country."""
    return daily_device_sketches(device_events, lg_k).select(
        "date", "app_id", "country",
        F.hll_sketch_estimate("devices_sketch").cast("double").alias("dau_estimate"))


def approx_purchase_revenue_quantiles(device_events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of counted purchase revenue (cents) per country, with the exact count."""
    values = counted_purchases(device_events).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", list(quantiles), accuracy)
    out = values.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("country", "n", *[F.col("__q")[i].cast("double").alias(n)
                                        for i, n in enumerate(names)])


def approx_devices_per_country(device_events: DataFrame, lg_k: int = DEVICES_LG_K) -> DataFrame:
    """Estimated distinct advertising ids per country (NULL country a group)."""
    return (device_events.groupBy("country")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("advertising_id", lg_k)).cast("double")
                 .alias("devices_estimate")))


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return approx_daily_active_users(Tables(spark, tables_dir).device_events)


def run_approx_purchase_revenue_quantiles(spark, tables_dir):
    return approx_purchase_revenue_quantiles(Tables(spark, tables_dir).device_events)


def run_approx_devices_per_country(spark, tables_dir):
    return approx_devices_per_country(Tables(spark, tables_dir).device_events)


def weekly_active_devices(device_events: DataFrame) -> DataFrame:
    """Estimated distinct devices per app and ISO week, unioned from the daily sketches."""
    daily = daily_device_sketches(device_events).withColumn("week", F.date_trunc("week", "date"))
    return rollup_active_devices(daily.withColumn("week", F.to_date("week")), "week", "app_id")


def run_weekly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return weekly_active_devices(Tables(spark, tables_dir).device_events)


def monthly_active_devices(device_events: DataFrame) -> DataFrame:
    """Estimated distinct devices per app and calendar month, unioned from the daily sketches.

    A device that is active on several days counts once. Events without a time are left out.
    """
    daily = daily_device_sketches(device_events.where(F.col("created_at").isNotNull()))
    return rollup_active_devices(daily.withColumn("month", F.to_date(F.date_trunc("month", "date"))), "month", "app_id")


def run_monthly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return monthly_active_devices(Tables(spark, tables_dir).device_events)
