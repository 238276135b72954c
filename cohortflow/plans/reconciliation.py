"""Per-device ad revenue against the revenue that the mediation report states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import clean_app_name, parse_day
from cohortflow.plans.mediation import newest_delivery
from cohortflow.session import use_utc
from cohortflow.sources.tables import Tables


def reconcile_device_revenue(user_ad_revenue: DataFrame, mediation_report: DataFrame) -> DataFrame:
    """Revenue and impressions per date and app on both sides, and the share that the device files explain.

    The report side is each date's newest delivery. Shards name apps by their cleaned names, so the
    report's names are cleaned too, and apps that then share a name are added up. A side without rows
    for a date and app is NULL. Rows without a valid date or an app name are left out.
    """
    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select("date", "app", *[F.coalesce(m, F.lit(0)).alias(f"{own}_{m}") for m in ("revenue", "impressions")],
                           F.lit(None).cast("double").alias(f"{other}_revenue"),
                           F.lit(None).cast("bigint").alias(f"{other}_impressions"))

    part = lambda n: F.get(F.split("shard_name", "_"), n)
    device = user_ad_revenue.select(parse_day(part(0)).alias("date"), part(1).alias("app"), "revenue", "impressions")
    reported = newest_delivery(mediation_report).select(
        parse_day("date").alias("date"), clean_app_name("appName").alias("app"), F.explode("data").alias("measures"))
    reported = reported.select("date", "app", "measures.revenue", "measures.impressions")
    # One grouping of both sides takes the place of a join: a side without rows adds up to NULL.
    both = side(device, "device", "reported").unionByName(side(reported, "reported", "device"))
    columns = ("device_revenue", "reported_revenue", "device_impressions", "reported_impressions")
    return (both.where(F.col("date").isNotNull() & (F.col("app") != "")).groupBy("date", "app")
            .agg(*[F.sum(c).alias(c) for c in columns])
            .withColumn("explained_share", F.try_divide("device_revenue", "reported_revenue")))


def run_reconcile_device_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return reconcile_device_revenue(t.user_ad_revenue, t.mediation_report)


#: The expected result in DuckDB's dialect.
RECONCILE_DEVICE_REVENUE_SQL = """
WITH device AS (
  SELECT try_strptime(split_part(shard_name, '_', 1), '%Y-%m-%d')::DATE AS date, split_part(shard_name, '_', 2) AS app,
         sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(impressions, 0))::BIGINT AS impressions
  FROM user_ad_revenue GROUP BY ALL
),
latest AS (SELECT date, max(timezone('UTC', fetched_at)::DATE) AS day FROM mediation_report GROUP BY ALL),
elements AS (
  SELECT m.date, replace(replace(appName, '''', ''), '_', '--') AS app, unnest(data) AS e
  FROM mediation_report m JOIN latest l ON m.date = l.date AND timezone('UTC', fetched_at)::DATE = l.day
),
reported AS (
  SELECT try_strptime(date, '%Y-%m-%d')::DATE AS date, app, sum(coalesce(e.revenue, 0)) AS revenue,
         sum(coalesce(e.impressions, 0))::BIGINT AS impressions
  FROM elements GROUP BY ALL
)
SELECT date, app, d.revenue AS device_revenue, r.revenue AS reported_revenue, d.impressions AS device_impressions,
       r.impressions AS reported_impressions, d.revenue / nullif(r.revenue, 0) AS explained_share
FROM (FROM device WHERE date IS NOT NULL AND app <> '') d
FULL JOIN (FROM reported WHERE date IS NOT NULL AND app <> '') r USING (date, app)"""
