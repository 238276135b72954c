"""Install-cohort economics: activity cells, allocated ad revenue, revenue horizons.

The cohort view joins two aggregates:

* activity cells: device events grouped by activity date, install date, age,
  campaign, site, app and country, with sessions, daily active devices and
  counted purchase revenue, plus the total sessions of the cell's activity
  date, app and country;
* publisher ad revenue per date, app and country.

Publisher ad revenue is shared out to cells by their share of sessions. By
default revenue is matched on the *install* date, as the original cohort view
does (the shares then need not add up to the day's revenue); ``revenue_date=
"activity"`` matches it on the activity date, which conserves revenue on days
with sessions.

Money stays in integer cents through the aggregates; only the published
cohort columns are divided by 100.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import as_date, counted_purchase, day_of, device_key, is_open
from cohortflow.operators.dedupe import latest_per_key, one_per_id
from cohortflow.plans.params import REPORT_AS_OF, REPORT_START, REVENUE_HORIZONS
from cohortflow.session import materialize, use_utc
from cohortflow.sources.tables import Tables

CELL_KEYS = ("created_date", "install_date", "days_since_install",
             "source_campaign_id", "site_id", "app_id", "country")

_EVENT_COLUMNS = ("id", "created_at", "acquired_at", "event", "event_type", "purchase_state",
                  "revenue", "advertising_id", "developer_device_id", "source_campaign_id",
                  "site_id", "app_id", "country")


def to_day(value) -> dt.date:
    """A ``datetime.date`` from a date or ``yyyy-MM-dd`` text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_range_filter(ts_col: str, first_day, last_day) -> F.Column:
    """``first_day <= date(ts) <= last_day`` written on the raw timestamp.

    Comparing the timestamp itself (rather than ``to_date(ts)``) lets the
    predicate reach the Parquet scan as a pushed filter. Days are UTC days.
    """
    lo = F.lit(f"{to_day(first_day)} 00:00:00").cast("timestamp")
    hi = F.lit(f"{to_day(last_day) + dt.timedelta(days=1)} 00:00:00").cast("timestamp")
    return (F.col(ts_col) >= lo) & (F.col(ts_col) < hi)


def activity_cells(device_events: DataFrame, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Sessions, active devices and counted purchase revenue of each cell of ``CELL_KEYS``.

    Events dated ``start`` to ``as_of + 1`` are kept (one row per event id);
    the extra day mirrors the original view, which reads events up to
    tomorrow.
    """
    last = to_day(as_of) + dt.timedelta(days=1)
    ev = device_events.select(*_EVENT_COLUMNS).where(day_range_filter("created_at", start, last))
    opened = is_open()
    return (one_per_id(ev).select("*", *cell_days())
            .groupBy(*CELL_KEYS)
            .agg(F.count_if(opened).alias("sessions"),
                 F.count_distinct(F.when(opened, device_key())).alias("dau"),
                 F.sum(F.when(counted_purchase(), F.col("revenue")).otherwise(F.lit(0)))
                 .alias("iap_revenue")))


def cell_days() -> list[F.Column]:
    """An event's activity day, install day and age, as its cell names them."""
    created, installed = day_of("created_at"), day_of("acquired_at")
    return [created.alias("created_date"), installed.alias("install_date"),
            F.datediff(created, installed).alias("days_since_install")]


def session_pool() -> F.Column:
    """The country under which sessions are pooled: NULL countries together as ``'un'``."""
    return F.coalesce(F.col("country"), F.lit("un"))


def with_session_totals(cells: DataFrame) -> DataFrame:
    """Adds ``app_country_sessions``: all sessions of the cell's activity date, app and country pool."""
    pool = session_pool()
    totals = (cells.groupBy(F.col("created_date").alias("__day"), F.col("app_id").alias("__app"), pool.alias("__country"))
              .agg(F.sum("sessions").alias("app_country_sessions")))
    same_pool = (F.col("created_date").eqNullSafe(F.col("__day")) & F.col("app_id").eqNullSafe(F.col("__app"))
                 & (pool == F.col("__country")))
    return cells.join(totals, same_pool).select(*CELL_KEYS, "sessions", "dau", "app_country_sessions", "iap_revenue")


def daily_activity_cells(device_events: DataFrame, start=REPORT_START,
                         as_of=REPORT_AS_OF) -> DataFrame:
    """Per-day cohort activity cells with their session totals (money in cents)."""
    return with_session_totals(activity_cells(device_events, start, as_of))


def daily_ad_revenue_by_app(daily_ad_revenue: DataFrame, publisher_apps: DataFrame,
                            start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Publisher ad revenue (cents) per date, app and country.

    The change feed is first reduced to the latest version of each id; rows of
    publisher apps missing from ``publisher_apps`` drop out in the inner join.
    """
    current = latest_per_key(daily_ad_revenue, ["id"], "loaded_at")
    current = current.where(F.col("date").between(as_date(start), as_date(as_of)))
    apps = publisher_apps.select(F.col("id").alias("__pa_id"), "app_id")
    return (current.join(apps, current["publisher_app_id"] == F.col("__pa_id"), "inner")
            .groupBy("date", "app_id", "country")
            .agg(F.sum(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue")))


def cohort_metrics(device_events: DataFrame, daily_ad_revenue: DataFrame,
                   publisher_apps: DataFrame, start=REPORT_START, as_of=REPORT_AS_OF,
                   revenue_date: str = "install") -> DataFrame:
    """Install-cohort cells with allocated ad revenue, IAP revenue and DAU.

    ``revenue_date`` is ``"install"`` (match ad revenue on the cell's install
    date) or ``"activity"`` (match on its activity date). Cells without a
    matching ad-revenue row, and cells with a NULL country, are absent.
    Because install date and age fix the activity date, each output key holds
    exactly one cell, so no final aggregation is needed.
    """
    if revenue_date not in ("install", "activity"):
        raise ValueError("revenue_date must be 'install' or 'activity'")
    # Totals are sums over the cells, so the cells are kept and the events scanned once.
    cells = with_session_totals(materialize(activity_cells(device_events, start, as_of)))
    ad = daily_ad_revenue_by_app(daily_ad_revenue, publisher_apps, start, as_of)
    return allocate_ad_revenue(cells, ad, "install_date" if revenue_date == "install" else "created_date")


def allocate_ad_revenue(cells: DataFrame, ad: DataFrame, match_col: str = "install_date") -> DataFrame:
    """Cohort cells: each gets its share, by sessions, of the ad revenue of its ``match_col``, app and country."""
    ad = ad.select(F.col("date").alias("__ad_date"), F.col("app_id").alias("__ad_app"),
                   F.col("country").alias("__ad_country"), F.col("revenue").alias("__ad_revenue"))
    joined = cells.join(ad, (F.col(match_col) == F.col("__ad_date"))
                        & (F.col("app_id") == F.col("__ad_app"))
                        & (F.col("country") == F.col("__ad_country")), "inner")
    share = F.try_divide(F.col("__ad_revenue") * F.col("sessions"), F.col("app_country_sessions"))
    return joined.select(
        "install_date", "days_since_install", "site_id", "source_campaign_id", "app_id", "country",
        (share / F.lit(100.0)).alias("publisher_ad_revenue"),
        (F.col("iap_revenue") / F.lit(100.0)).alias("iap_revenue"),
        F.col("dau").alias("daily_active_users"))


def cohort_revenue_horizons(cohort_cells: DataFrame, campaigns: DataFrame,
                            horizons=REVENUE_HORIZONS) -> DataFrame:
    """Cumulative cohort revenue at each day-N horizon and in total.

    ``cohort_revenue_dN`` sums cell revenue (IAP plus allocated ad revenue,
    each defaulting to 0) over ages strictly below N; negative ages count in
    every horizon, and a horizon with no qualifying cell is NULL. Apps merge:
    the grain is country, site, campaign name and install date.
    """
    names = (campaigns.select(F.col("id").alias("__c_id"),
                                               F.col("name").alias("campaign_name")))
    named = cohort_cells.join(names, F.col("source_campaign_id") == F.col("__c_id"), "left")
    revenue = (F.coalesce(F.col("iap_revenue"), F.lit(0.0))
               + F.coalesce(F.col("publisher_ad_revenue"), F.lit(0.0)))
    age = F.col("days_since_install")
    return (named.groupBy("country", "site_id", "campaign_name",
                          F.col("install_date").alias("date"))
            .agg(*[F.sum(F.when(age < n, revenue)).alias(f"cohort_revenue_d{n}") for n in horizons],
                 F.sum(revenue).alias("cohort_revenue_total")))


def installs(device_events: DataFrame) -> DataFrame:
    """Distinct (advertising id, acquisition time) pairs among open events."""
    return (device_events.where(is_open()).select("advertising_id", "acquired_at").distinct())


def device_ad_revenue(user_ad_revenue: DataFrame) -> DataFrame:
    """Total ad revenue per advertising id over all shards (NULL ids form one row)."""
    return user_ad_revenue.groupBy("advertising_id").agg(F.sum("revenue").alias("revenue"))


def revenue_per_install(device_events: DataFrame, user_ad_revenue: DataFrame) -> DataFrame:
    """Ad revenue per install, by raw acquisition timestamp.

    Each install is credited with its device's whole revenue, so a device
    acquired twice counts fully at both times. NULL advertising ids neither
    join nor count. The all-zero advertising id is one ordinary (and very
    large) device: the join relies on adaptive skew handling to split it.
    """
    inst = installs(device_events)
    per_device = device_ad_revenue(user_ad_revenue.where(F.col("advertising_id").isNotNull()))
    per_device = per_device.select(F.col("advertising_id").alias("__ad_id"),
                                   F.col("revenue").alias("__revenue"))
    joined = inst.join(per_device, inst["advertising_id"] == F.col("__ad_id"), "left")
    out = joined.groupBy("acquired_at").agg(
        F.sum("__revenue").alias("revenue"),
        F.count_distinct("advertising_id").alias("installs"))
    return out.withColumn("revenue_per_install", F.try_divide(F.col("revenue"), F.col("installs")))


def top_devices_by_ad_revenue(user_ad_revenue: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` advertising ids earning the most ad revenue, ranked from 1.

    Ties are broken by advertising id. The top-n is taken per partition and
    merged (``TakeOrderedAndProject``), so only ``n`` rows per partition move.
    """
    per_device = device_ad_revenue(user_ad_revenue.where(F.col("advertising_id").isNotNull()))
    order = [F.col("revenue").desc(), F.col("advertising_id").asc()]
    top = per_device.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "advertising_id", "revenue")


# ---------------------------------------------------------------- runners

def run_daily_activity_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_activity_cells(Tables(spark, tables_dir).device_events)


def run_daily_ad_revenue_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return daily_ad_revenue_by_app(t.daily_ad_revenue, t.publisher_apps)


def run_cohort_metrics(spark: SparkSession, tables_dir: str,
                       view_name: str = "cohort_metrics") -> DataFrame:
    """Install-mode cohort metrics, published as the temporary view ``view_name``."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    out = cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps)
    out.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def run_cohort_metrics_activity_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps,
                          revenue_date="activity")


def run_cohort_revenue_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    cells = cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps)
    return cohort_revenue_horizons(cells, t.campaigns)


def run_revenue_per_install(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return revenue_per_install(t.device_events, t.user_ad_revenue)


def run_device_ad_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_ad_revenue(Tables(spark, tables_dir).user_ad_revenue)


def run_distinct_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return installs(Tables(spark, tables_dir).device_events)


def run_top_devices_by_ad_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_devices_by_ad_revenue(Tables(spark, tables_dir).user_ad_revenue)
