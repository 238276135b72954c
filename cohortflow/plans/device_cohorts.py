"""Ad revenue as measured per device, by install day and campaign.

Unlike the cohort reports, which share out an app's revenue by sessions, this uses the revenue that
the per-device files state, so it needs no allocation but covers only devices with an advertising id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import day_of, is_open
from cohortflow.session import use_utc
from cohortflow.sources.payloads import with_shard_fields
from cohortflow.sources.tables import Tables

#: Shared by all devices that limit ad tracking.
NO_ADVERTISING_ID = "00000000-0000-0000-0000-000000000000"
HORIZONS = (1, 7, 14, 30)


def device_installs(device_events: DataFrame) -> DataFrame:
    """``advertising_id, install_date, source_campaign_id`` of each device that opened an app.

    A device is installed when it was first acquired. If that time has several campaigns, the smallest
    id counts; NULL only if it has none. Rows without an id of their own stand for many devices and are
    left out.
    """
    own_id = F.col("advertising_id") != NO_ADVERTISING_ID
    campaign = F.col("source_campaign_id")
    first = F.min(F.struct("acquired_at", campaign.isNull().alias("organic"), campaign.alias("campaign")))
    return (device_events.where(is_open() & own_id).groupBy("advertising_id").agg(first.alias("install"))
            .select("advertising_id", day_of("install.acquired_at").alias("install_date"),
                    F.col("install.campaign").alias("source_campaign_id")))


def device_ad_revenue_cohorts(device_events: DataFrame, user_ad_revenue: DataFrame) -> DataFrame:
    """Installs and their cumulative ad revenue per install day and campaign.

    ``revenue_dN`` is the revenue of shards dated less than N days after the install, earlier ones
    included. Shards without a date count only in ``revenue_total``. Revenue of devices that never
    opened an app is left out; cohorts without revenue have 0.
    """
    installs = device_installs(device_events)
    shards = with_shard_fields(user_ad_revenue.where(F.col("advertising_id") != NO_ADVERTISING_ID))
    daily = (shards.groupBy(F.col("advertising_id").alias("earner"), "dataset_date").agg(F.sum("revenue").alias("revenue")))
    age = F.datediff("dataset_date", "install_date")
    sums = {f"revenue_d{n}": F.sum(F.when(age < n, F.col("revenue")).otherwise(0.0)) for n in HORIZONS}
    sums["revenue_total"] = F.sum(F.coalesce("revenue", F.lit(0.0)))
    devices = (installs.join(daily, F.col("advertising_id") == F.col("earner"), "left")
               .groupBy("advertising_id", "install_date", "source_campaign_id").agg(*[c.alias(n) for n, c in sums.items()]))
    cohorts = devices.groupBy("install_date", "source_campaign_id").agg(
        F.count(F.lit(1)).alias("installs"), *[F.sum(n).alias(n) for n in sums])
    return cohorts.withColumn("revenue_per_install", F.col("revenue_total") / F.col("installs"))


def run_device_ad_revenue_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return device_ad_revenue_cohorts(t.device_events, t.user_ad_revenue)
