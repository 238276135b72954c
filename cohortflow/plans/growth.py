"""How an app's audience grows: weekly user movements, and how far new players get.

Both reports first combine a user's rows by week or hour. The all-zero advertising id makes one user
per app very large, and this spreads its rows over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import as_date, counted_purchase, day_of, is_open
from cohortflow.plans.engagement import USER, with_device
from cohortflow.plans.params import REPORT_AS_OF
from cohortflow.session import use_utc
from cohortflow.sources.tables import Tables

#: Events that lead from an install to the first purchase, in order. Everyone reaches the first.
FUNNEL = ("install", "open", "tutorial_complete", "level_complete", "purchase")


def monday_of(time: str | Column) -> Column:
    """The Monday that begins the week of a date or timestamp."""
    return F.date_trunc("week", time).cast("date")


def weekly_growth(device_events: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Active users per app and week, and how they differ from the week before.

    Active users are new, retained from the week before, or returning after a longer break. Lost users
    were active the week before only. Weeks without activity have a row too, from an app's first active
    week to that of ``as_of``; so ``active = active before + new + returning - lost`` in every row.
    """
    weeks = (with_device(device_events.where(is_open() & (day_of("created_at") <= as_date(as_of))))
             .select(*USER, monday_of("created_at").alias("week_start")).distinct())
    last_active = F.lag("week_start").over(Window.partitionBy(*USER).orderBy("week_start"))
    gap = F.datediff("week_start", last_active)
    counts = (weeks.withColumn("gap", gap).groupBy("week_start", "app_id")
              .agg(F.count(F.lit(1)).alias("active_users"), F.count_if(F.col("gap").isNull()).alias("new_users"),
                   F.count_if(F.col("gap") == 7).alias("retained_users"),
                   F.count_if(F.col("gap") > 7).alias("returning_users")))
    # A row for each app and week from here on. The next active week tells which weeks between had nobody.
    by_week = Window.partitionBy("app_id").orderBy("week_start")
    until = F.coalesce(F.date_sub(F.lead("week_start").over(by_week), 7), monday_of(as_date(as_of)))
    measures = ("active_users", "new_users", "retained_users", "returning_users")
    every = counts.withColumn("until", until).withColumn("week", F.explode(F.sequence("week_start", "until", F.expr("INTERVAL 7 DAYS"))))
    every = every.select(F.col("week").alias("week_start"), "app_id", *[
        F.when(F.col("week") == F.col("week_start"), F.col(m)).otherwise(0).alias(m) for m in measures])
    lost = F.coalesce(F.lag("active_users").over(by_week), F.lit(0)) - F.col("retained_users")
    return every.withColumn("lost_users", lost)


def onboarding_funnel(device_events: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Users of each install week and app who reached each step of ``FUNNEL``, in that order.

    A step counts from the time at which the one before it was reached, so a purchase before the first
    open leads nowhere. Purchases must be counted ones. Rows without a time or after ``as_of`` reach no
    step, but their ``acquired_at`` still dates the install.
    """
    step = F.lit(None).cast("int")
    for number, event in enumerate(FUNNEL[1:], 1):
        is_step = F.col("event") == event
        step = F.when(is_step & counted_purchase() if event == "purchase" else is_step, number).otherwise(step)
    dated = day_of("created_at") <= as_date(as_of)
    moves = with_device(device_events).select(*USER, "acquired_at", "created_at", F.when(dated, step).alias("step"))

    # What an hour does to a user depends on the step at its start: entry s is the step at its end. Hours
    # are combined first and then chained, so no group holds all rows of a large user.
    start = F.array(*[F.lit(s) for s in range(len(FUNNEL))])
    hour_moves = F.array_sort(F.collect_set(F.when(F.col("step").isNotNull(), F.struct("created_at", "step"))))
    after = F.aggregate("moves", start, lambda state, m: F.transform(state, lambda s: F.when(s == m["step"] - 1, s + 1).otherwise(s)))
    hours = (moves.groupBy(*USER, F.date_trunc("hour", F.when(F.col("step").isNotNull(), F.col("created_at"))).alias("hour"))
             .agg(F.min("acquired_at").alias("acquired_at"), hour_moves.alias("moves"))
             .select(*USER, "acquired_at", "hour", after.alias("after")))
    reached = F.aggregate("hours", F.lit(0), lambda s, h: F.get(h["after"], s))
    players = (hours.groupBy(*USER)
               .agg(F.min("acquired_at").alias("acquired_at"), F.array_sort(F.collect_list(F.struct("hour", "after"))).alias("hours"))
               .select("app_id", monday_of("acquired_at").alias("install_week"), reached.alias("reached")))
    cohorts = players.groupBy("install_week", "app_id").agg(
        F.count(F.lit(1)).alias("installs"),
        F.array(*[F.count_if(F.col("reached") >= s) for s in range(len(FUNNEL))]).alias("users"))
    return (cohorts.select("*", F.posexplode("users").alias("step", "step_users"))
            .select("install_week", "app_id", "step", F.get(F.array(*[F.lit(e) for e in FUNNEL]), "step").alias("event"),
                    F.col("step_users").alias("users"), (F.col("step_users") / F.col("installs")).alias("share")))


def run_weekly_growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return weekly_growth(Tables(spark, tables_dir).device_events)


def run_onboarding_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return onboarding_funnel(Tables(spark, tables_dir).device_events)
