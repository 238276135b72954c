"""Campaign reports: network spend, attribution totals and their blend.

The blend puts three aggregates on one grain, ``country, site_id,
campaign_name, date``, and joins them there: attribution totals and network
spend must both have the key (inner join), cohort revenue horizons attach
where they exist (left join). Each side is aggregated *before* the joins,
so the joins see one row per key and cannot fan out.

Units differ by source, as in the original view: attribution money is in
cents, network spend in currency units, cohort revenue in cents / 100.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import as_date, parse_day
from cohortflow.operators.dedupe import latest_rows_per_key
from cohortflow.plans.cohorts import cohort_metrics, cohort_revenue_horizons
from cohortflow.session import use_utc
from cohortflow.sources.tables import Tables

BLEND_KEYS = ("country", "site_id", "campaign_name", "date")
REPORT_KEYS = ("date", "app_id", "campaign_id", "country", "site_id")
ATTRIBUTION_MEASURES = ("tracked_impressions", "tracked_clicks", "tracked_installs",
                        "reported_clicks", "reported_spend", "iap_revenue", "reported_installs",
                        "reported_impressions", "publisher_ad_revenue")
SPEND_MEASURES = ("spend_is", "completions_is", "impressions_is", "clicks_is", "installs_is")


def network_spend_totals(network_report: DataFrame) -> DataFrame:
    """Network spend conformed to the blend grain; one (greatest) label per group."""
    return (network_report
            .groupBy(F.col("country"),
                     F.col("applicationId").cast("string").alias("site_id"),
                     F.col("campaignName").alias("campaign_name"),
                     parse_day("date").alias("date"))
            .agg(F.max("applicationName").alias("application_name"),
                 F.max("os").alias("os"),
                 F.sum("spend").alias("spend_is"),
                 F.sum("completions").alias("completions_is"),
                 F.sum("impressions").alias("impressions_is"),
                 F.sum("clicks").alias("clicks_is"),
                 F.sum("installs").alias("installs_is")))


def spend_by_network(reporting_metrics: DataFrame) -> DataFrame:
    """Spend and installs per date and ad network (NULL networks together) from the current report rows."""
    measures = ("reported_spend", "reported_installs", "tracked_installs")
    return (current_reporting_metrics(reporting_metrics).groupBy("date", "ad_network_id")
            .agg(*[F.sum(m).alias(m) for m in measures]))


def current_reporting_metrics(reporting_metrics: DataFrame) -> DataFrame:
    """Rows carrying the latest ``loaded_at`` of their report key (ties kept)."""
    return latest_rows_per_key(reporting_metrics, REPORT_KEYS, "loaded_at")


def attribution_totals(reporting_metrics: DataFrame, campaigns: DataFrame,
                       ad_networks: DataFrame, apps: DataFrame) -> DataFrame:
    """Attribution measures summed to the blend grain, with network and game names."""
    rm = current_reporting_metrics(reporting_metrics)
    c = campaigns.select(F.col("id").alias("__cid"), F.col("name").alias("campaign_name"))
    n = ad_networks.select(F.col("id").alias("__nid"), F.col("name").alias("__network"))
    a = apps.select(F.col("id").alias("__aid"), F.col("name").alias("__game"))
    named = (rm.join(c, F.col("campaign_id") == F.col("__cid"), "left")
               .join(n, F.col("ad_network_id") == F.col("__nid"), "left")
               .join(a, F.col("app_id") == F.col("__aid"), "left"))
    return (named.groupBy(*BLEND_KEYS)
            .agg(F.max("__network").alias("ad_network_name"), F.max("__game").alias("game_name"),
                 *[F.sum(m).alias(m) for m in ATTRIBUTION_MEASURES]))


def blended_campaign_report(attribution: DataFrame, spend: DataFrame,
                            horizons: DataFrame) -> DataFrame:
    """Blend attribution totals, network spend and cohort revenue horizons."""
    s = spend.select(*[F.col(k).alias(f"__s_{k}") for k in BLEND_KEYS],
                     "application_name", "os", *SPEND_MEASURES)
    h_cols = [c for c in horizons.columns if c.startswith("cohort_revenue_")]
    h = horizons.select(*[F.col(k).alias(f"__h_{k}") for k in BLEND_KEYS], *h_cols)
    on_s = None
    on_h = None
    for k in BLEND_KEYS:
        cs = attribution[k] == F.col(f"__s_{k}")
        ch = attribution[k] == F.col(f"__h_{k}")
        on_s = cs if on_s is None else on_s & cs
        on_h = ch if on_h is None else on_h & ch
    blended = attribution.join(s, on_s, "inner").join(h, on_h, "left")
    return blended.select("application_name", "os", *[attribution[c] for c in attribution.columns],
                          *SPEND_MEASURES, *h_cols)


def roas_by_campaign(blended: DataFrame, horizon: int = 7) -> DataFrame:
    """Day-N return on ad spend per campaign name and install date."""
    spend = F.sum("reported_spend") / F.lit(100.0)
    revenue = F.sum(f"cohort_revenue_d{horizon}")
    out = blended.groupBy("campaign_name", "date").agg(spend.alias("spend"),
                                                       revenue.alias(f"revenue_d{horizon}"))
    roas = F.when(F.col("spend") != 0, F.col(f"revenue_d{horizon}") / F.col("spend"))
    return out.withColumn(f"roas_d{horizon}", roas)


def cost_per_install(spend_totals: DataFrame) -> DataFrame:
    """Network-reported cost per install per campaign name, country and day."""
    out = spend_totals.groupBy("campaign_name", "country", "date").agg(
        F.sum("spend_is").alias("spend"), F.sum("installs_is").alias("installs"))
    return out.withColumn("cpi", F.when(F.col("installs") != 0, F.col("spend") / F.col("installs")))


def advertiser_report(network_report: DataFrame, first_day, last_day,
                      max_rows: int | None = None) -> DataFrame:
    """Impressions, clicks, completions and spend by day, campaign, country and device type.

    ``max_rows`` optionally caps the report to its first rows in dimension
    order, as a paged vendor answer would be; by default every row is kept.
    """
    day = parse_day("date")
    out = (network_report.where(day.between(as_date(first_day), as_date(last_day)))
           .groupBy(day.alias("date"), F.col("campaignName").alias("campaign_name"),
                    F.col("country"), F.col("deviceType").alias("device_type"))
           .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                F.sum("completions").alias("completions"), F.sum("spend").alias("spend")))
    if max_rows is not None:
        out = out.orderBy("date", "campaign_name", "country", "device_type").limit(max_rows)
    return out


def campaign_name_blend_coverage(network_report: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How many attribution campaigns carry each network-report campaign name exactly."""
    rows = (network_report.where(F.col("campaignName").isNotNull())
            .groupBy(F.col("campaignName").alias("campaign_name"))
            .agg(F.count(F.lit(1)).alias("report_rows")))
    names = (campaigns.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("__name"))
             .agg(F.count(F.lit(1)).alias("__n")))
    out = rows.join(names, F.col("campaign_name") == F.col("__name"), "left")
    return out.select("campaign_name", "report_rows",
                      F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("matching_campaigns"))


def spend_vs_revenue_by_network(reporting_metrics: DataFrame, cohort_cells: DataFrame, campaigns: DataFrame,
                                ad_networks: DataFrame) -> DataFrame:
    """What each ad network cost, next to what the installs it brought have earned, by week.

    Spend counts in the week of its report date, revenue (of all ages) in the week of the install; weeks
    begin on Monday. Cells without a known campaign, and spend without a network, share the NULL
    network. A side without rows is NULL, and so is ``roas`` then, or if nothing was spent.
    """
    def week(day: str) -> F.Column:
        return F.to_date(F.date_trunc("week", day)).alias("week_start")

    spend = current_reporting_metrics(reporting_metrics).select(
        "ad_network_id", week("date"), (F.col("reported_spend") / 100.0).alias("spend"))
    earned = F.coalesce("iap_revenue", F.lit(0.0)) + F.coalesce("publisher_ad_revenue", F.lit(0.0))
    cells = cohort_cells.groupBy("source_campaign_id", week("install_date")).agg(F.sum(earned).alias("revenue"))
    known = campaigns.select(F.col("id").alias("source_campaign_id"), "ad_network_id")
    revenue = cells.join(known, "source_campaign_id", "left").select("ad_network_id", "week_start", "revenue")
    both = (spend.unionByName(revenue, allowMissingColumns=True).groupBy("ad_network_id", "week_start")
            .agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue")))
    names = ad_networks.select(F.col("id").alias("ad_network_id"), F.col("name").alias("ad_network_name"))
    return both.join(names, "ad_network_id", "left").select(
        "ad_network_id", "week_start", "ad_network_name", "spend", "revenue", F.try_divide("revenue", "spend").alias("roas"))


# ---------------------------------------------------------------- runners

def _blend_inputs(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    t = Tables(spark, tables_dir)
    attribution = attribution_totals(t.reporting_metrics, t.campaigns, t.ad_networks, t.apps)
    spend = network_spend_totals(t.network_report)
    cells = cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps)
    horizons = cohort_revenue_horizons(cells, t.campaigns)
    return attribution, spend, horizons


def run_network_spend_totals(spark, tables_dir):
    return network_spend_totals(Tables(spark, tables_dir).network_report)


def run_attribution_totals(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return attribution_totals(t.reporting_metrics, t.campaigns, t.ad_networks, t.apps)


def run_blended_campaign_report(spark, tables_dir, view_name: str = "blended_campaign_report"):
    """The blended report, published as the temporary view ``view_name``."""
    blended = blended_campaign_report(*_blend_inputs(spark, tables_dir))
    blended.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def run_roas_by_campaign(spark, tables_dir):
    return roas_by_campaign(blended_campaign_report(*_blend_inputs(spark, tables_dir)))


def run_cost_per_install(spark, tables_dir):
    return cost_per_install(network_spend_totals(Tables(spark, tables_dir).network_report))


def run_advertiser_report(spark, tables_dir, first_day=dt.date(2024, 3, 1),
                          last_day=dt.date(2024, 5, 31)):
    return advertiser_report(Tables(spark, tables_dir).network_report, first_day, last_day)


def run_campaign_name_blend_coverage(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return campaign_name_blend_coverage(t.network_report, t.campaigns)


def run_spend_vs_revenue_by_network(spark, tables_dir):
    use_utc(spark)
    t = Tables(spark, tables_dir)
    cells = cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps)
    return spend_vs_revenue_by_network(t.reporting_metrics, cells, t.campaigns, t.ad_networks)
