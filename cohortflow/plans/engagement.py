"""User-level engagement: active devices, retention, new users, sessions, payers.

A *user* is a device within one app: ``(app_id, coalesce(advertising_id,
developer_device_id))``; rows with neither id belong to no user. A user's
install date is the day of its earliest ``acquired_at``, and its country the
country of its earliest event (smallest non-NULL value among ties).

Per-user facts are computed with grouped aggregations (partial aggregation
before the shuffle), never with windows over the user: the all-zero
advertising id of limit-ad-tracking devices makes one user per app very large.
Reports that read the per-user table twice (cohort sizes and a join)
materialise it once in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import as_date, counted_purchase, day_of, device_key, is_open
from cohortflow.operators.dedupe import one_per_id
from cohortflow.plans.cohorts import daily_ad_revenue_by_app
from cohortflow.plans.params import REPORT_AS_OF, TRIANGLE_MAX_AGE
from cohortflow.session import materialize, use_utc
from cohortflow.sources.tables import Tables

USER = ("app_id", "user_device")


def with_device(device_events: DataFrame) -> DataFrame:
    """Add the ``user_device`` identity column and drop rows that have none."""
    return (device_events.withColumn("user_device", device_key())
            .where(F.col("user_device").isNotNull()))


def users(device_events: DataFrame) -> DataFrame:
    """One row per user: ``app_id, user_device, install_date, country``."""
    ev = with_device(device_events)
    first_event = F.min(F.when(F.col("created_at").isNotNull(),
                               F.struct(F.col("created_at"),
                                        F.col("country").isNull().alias("no_country"),
                                        F.col("country"))))
    return (ev.groupBy(*USER)
            .agg(F.min("acquired_at").alias("first_acquired_at"), first_event.alias("__first"))
            .select(*USER, day_of("first_acquired_at").alias("install_date"),
                    F.col("__first.country").alias("country")))


def open_days(device_events: DataFrame) -> DataFrame:
    """Distinct (user, activity day) pairs with at least one open."""
    return (with_device(device_events).where(is_open() & F.col("created_at").isNotNull())
            .select(*USER, day_of("created_at").alias("day")).distinct())


def _age_grid(cohorts: DataFrame, as_of, max_age: int) -> DataFrame:
    """Every age 0..max_age of each cohort row whose day is on or before ``as_of``."""
    last_age = F.least(F.lit(max_age), F.datediff(as_date(as_of), F.col("install_date")))
    return (cohorts.where(last_age >= 0)
            .withColumn("age", F.explode(F.sequence(F.lit(0), last_age))))


def retention_matrix(device_events: DataFrame, as_of=REPORT_AS_OF,
                     max_age: int = TRIANGLE_MAX_AGE) -> DataFrame:
    """Share of each install cohort (day, app) that opened the app at each age 0..max_age."""
    u = materialize(users(device_events).select(*USER, "install_date"))
    cohorts = u.groupBy("install_date", "app_id").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (open_days(device_events).join(u, list(USER))
              .withColumn("age", F.datediff("day", "install_date"))
              .where(F.col("age").between(0, max_age) & (F.col("day") <= as_date(as_of)))
              .groupBy("install_date", "app_id", "age")
              .agg(F.count(F.lit(1)).alias("active_users")))
    grid = _age_grid(cohorts, as_of, max_age)
    out = grid.join(active, ["install_date", "app_id", "age"], "left")
    active_users = F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint")
    return out.select("install_date", "app_id", F.col("age").cast("int").alias("age"),
                      "cohort_users", active_users.alias("active_users"),
                      (active_users / F.col("cohort_users")).alias("retention"))


def counted_purchases(device_events: DataFrame) -> DataFrame:
    """Counted purchases (state 0 or 3), one row per event id."""
    return one_per_id(device_events.where(counted_purchase()))


def cohort_iap_revenue_per_install(device_events: DataFrame, as_of=REPORT_AS_OF,
                                   max_age: int = TRIANGLE_MAX_AGE) -> DataFrame:
    """Cumulative counted purchase revenue per installed user, by cohort and age.

    Revenue at age ``a`` counts the cohort's purchases dated up to
    ``install_date + a``, including purchases dated before the install.
    """
    u = materialize(users(device_events).select(*USER, "install_date"))
    cohorts = u.groupBy("install_date", "app_id").agg(F.count(F.lit(1)).alias("cohort_users"))
    bought = (with_device(counted_purchases(device_events)
                          .where(F.col("revenue").isNotNull() & F.col("created_at").isNotNull()))
              .groupBy(*USER, day_of("created_at").alias("day"))
              .agg(F.sum("revenue").alias("revenue")))
    daily = (bought.join(u, list(USER))
             .withColumn("age", F.greatest(F.lit(0), F.datediff("day", "install_date")))
             .where(F.col("age") <= max_age)
             .groupBy("install_date", "app_id", "age")
             .agg(F.sum("revenue").alias("day_revenue")))
    grid = _age_grid(cohorts, as_of, max_age).join(daily, ["install_date", "app_id", "age"], "left")
    running = Window.partitionBy("install_date", "app_id").orderBy("age") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revenue = F.sum(F.coalesce(F.col("day_revenue"), F.lit(0))).over(running).cast("bigint")
    out = grid.select("install_date", "app_id", F.col("age").cast("int").alias("age"),
                      "cohort_users", revenue.alias("revenue"))
    return out.withColumn("revenue_per_install",
                          F.col("revenue") / F.lit(100.0) / F.col("cohort_users"))


def payer_conversion(device_events: DataFrame, within_days: int = 7) -> DataFrame:
    """Share of each install cohort with a counted purchase before ``install_date + within_days``."""
    u = users(device_events).select(*USER, "install_date")
    first_buy = (with_device(device_events.where(counted_purchase() & F.col("created_at").isNotNull()))
                 .groupBy(*USER).agg(F.min(day_of("created_at")).alias("first_purchase_day")))
    paid = F.col("first_purchase_day") < F.date_add(F.col("install_date"), within_days)
    return (u.join(first_buy, list(USER), "left")
            .groupBy("install_date", "app_id")
            .agg(F.count(F.lit(1)).alias("cohort_users"), F.count_if(paid).alias("payers"))
            .withColumn("conversion", F.col("payers") / F.col("cohort_users")))


def day_n_retention(device_events: DataFrame, as_of=REPORT_AS_OF, days=(1, 7)) -> DataFrame:
    """Day-N retention by activity day and user country, for each N in ``days``."""
    u = materialize(users(device_events))
    cohorts = (u.groupBy("install_date", "country").agg(F.count(F.lit(1)).alias("cohort_users"))
               .withColumn("day_n", F.explode(F.array(*[F.lit(n) for n in days])))
               .withColumn("date", F.date_add("install_date", F.col("day_n")))
               .where(F.col("date") <= as_date(as_of)))
    returning = (open_days(device_events).join(u, list(USER))
                 .withColumn("day_n", F.datediff("day", "install_date"))
                 .where(F.col("day_n").isin(*days))
                 .groupBy("install_date", "country", "day_n")
                 .agg(F.count(F.lit(1)).alias("returning_users")))
    out = cohorts.join(returning, (cohorts["install_date"] == returning["install_date"])
                       & cohorts["country"].eqNullSafe(returning["country"])
                       & (cohorts["day_n"] == returning["day_n"]), "left")
    back = F.coalesce(returning["returning_users"], F.lit(0)).cast("bigint")
    return out.select("date", cohorts["country"], cohorts["day_n"].cast("int").alias("day_n"),
                      "cohort_users", back.alias("returning_users"),
                      (back / F.col("cohort_users")).alias("retention"))


def new_users_daily(device_events: DataFrame) -> DataFrame:
    """New users per install day, user country and app."""
    return (users(device_events).groupBy("install_date", "country", "app_id")
            .agg(F.count(F.lit(1)).alias("new_users")))


def unique_sessions_daily(device_events: DataFrame) -> DataFrame:
    """Distinct open-event ids per activity day, row country and app."""
    return (device_events.where(is_open() & F.col("created_at").isNotNull())
            .groupBy(day_of("created_at").alias("date"), "country", "app_id")
            .agg(F.count_distinct("id").alias("sessions")))


def daily_active_users(device_events: DataFrame) -> DataFrame:
    """Distinct devices that opened each app on each day."""
    return (device_events.where(is_open() & F.col("created_at").isNotNull())
            .groupBy(day_of("created_at").alias("date"), "app_id")
            .agg(F.count_distinct(device_key()).alias("dau")))


def iap_revenue_by_product(device_events: DataFrame) -> DataFrame:
    """Counted purchases, their revenue (cents) and paying devices per day, app and product."""
    return (counted_purchases(device_events)
            .groupBy(day_of("created_at").alias("date"), "app_id", "product_id")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"),
                 F.count_distinct(device_key()).alias("payers")))


def arpdau_daily(device_events: DataFrame, daily_ad_revenue: DataFrame,
                 publisher_apps: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Average revenue per daily active user: (purchase + publisher ad revenue) / DAU."""
    ev = one_per_id(device_events.select("id", "created_at", "event", "event_type",
                                         "purchase_state", "revenue", "advertising_id",
                                         "developer_device_id", "app_id", "country")
                    .where(F.col("country").isNotNull()))
    days = (ev.groupBy(day_of("created_at").alias("date"), "app_id", "country")
            .agg(F.count_distinct(F.when(is_open(), device_key())).alias("dau"),
                 F.sum(F.when(counted_purchase(), F.col("revenue"))).alias("iap"))
            .where(F.col("dau") > 0))
    ad = daily_ad_revenue_by_app(daily_ad_revenue, publisher_apps, as_of=as_of)
    ad = ad.select(F.col("date").alias("__d"), F.col("app_id").alias("__a"),
                   F.col("country").alias("__c"), F.col("revenue").alias("__ad"))
    joined = days.join(ad, (F.col("date") == F.col("__d")) & (F.col("app_id") == F.col("__a"))
                       & (F.col("country") == F.col("__c")), "left")
    revenue = (F.coalesce(F.col("iap"), F.lit(0)) + F.coalesce(F.col("__ad"), F.lit(0))) / F.lit(100.0)
    return joined.select("date", "app_id", "country", "dau", revenue.alias("revenue"),
                         (revenue / F.col("dau")).alias("arpdau"))


def dimension_values(device_events: DataFrame, dimension: str, first_day, last_day) -> DataFrame:
    """Distinct values of ``dimension`` among events dated ``first_day``..``last_day``."""
    from cohortflow.plans.cohorts import day_range_filter
    return (device_events.where(day_range_filter("created_at", first_day, last_day))
            .select(F.col(dimension).alias("value")).distinct())


# ---------------------------------------------------------------- runners

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, tables_dir).device_events


def run_retention_matrix(spark, tables_dir):
    return retention_matrix(_events(spark, tables_dir))


def run_cohort_iap_revenue_per_install(spark, tables_dir):
    return cohort_iap_revenue_per_install(_events(spark, tables_dir))


def run_payer_conversion_d7(spark, tables_dir):
    return payer_conversion(_events(spark, tables_dir), 7)


def run_day_n_retention(spark, tables_dir):
    return day_n_retention(_events(spark, tables_dir))


def run_new_users_daily(spark, tables_dir):
    return new_users_daily(_events(spark, tables_dir))


def run_unique_sessions_daily(spark, tables_dir):
    return unique_sessions_daily(_events(spark, tables_dir))


def run_daily_active_users(spark, tables_dir):
    return daily_active_users(_events(spark, tables_dir))


def run_iap_revenue_by_product(spark, tables_dir):
    return iap_revenue_by_product(_events(spark, tables_dir))


def run_arpdau_daily(spark, tables_dir):
    ev = _events(spark, tables_dir)
    t = Tables(spark, tables_dir)
    return arpdau_daily(ev, t.daily_ad_revenue, t.publisher_apps)


def run_dimension_values(spark, tables_dir, dimension: str = "country",
                         first_day=dt.date(2024, 5, 1), last_day=dt.date(2024, 5, 31)):
    return dimension_values(_events(spark, tables_dir), dimension, first_day, last_day)
