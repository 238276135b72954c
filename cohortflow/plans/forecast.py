"""Day-30 lifetime value forecast per campaign cohort.

A campaign cohort is the users a campaign (by name) acquired on one install day. Its cumulative
revenue (purchase plus allocated publisher ad revenue, from the cohort view) is known up to the days
observed so far. Two things tell how much is still to come by day 30: what the cohort has earned at
the latest observed horizon H, and how many users it had on its first day. Both are scaled by what
mature cohorts (observed for 30 days or more) earned after H:

    growth = (revenue_dH * growth per revenue + users_d0 * growth per user) / 2

The rates of a campaign's own cohorts are blended with those of all campaigns by evidence: the common
rate counts as much as ``PRIOR_COHORTS`` average cohorts. Mature cohorts report their actual revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import as_date
from cohortflow.plans.cohorts import cohort_metrics
from cohortflow.plans.params import REPORT_AS_OF
from cohortflow.session import materialize, use_utc
from cohortflow.sources.tables import Tables

BASIS_HORIZONS = (1, 2, 3, 4, 5, 6, 7, 14)
TARGET_HORIZON = 30
#: How many average cohorts the growth common to all campaigns weighs beside a campaign's own cohorts.
PRIOR_COHORTS = 3


def campaign_cohort_curves(cells: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Cumulative revenue at each horizon per campaign name and install day."""
    names = (campaigns.select(F.col("id").alias("__cid"),
                                               F.col("name").alias("campaign_name")))
    named = cells.join(names, F.col("source_campaign_id") == F.col("__cid"), "left")
    revenue = (F.coalesce(F.col("iap_revenue"), F.lit(0.0))
               + F.coalesce(F.col("publisher_ad_revenue"), F.lit(0.0)))
    age = F.col("days_since_install")
    horizons = BASIS_HORIZONS + (TARGET_HORIZON,)
    curves = named.groupBy("campaign_name", "install_date").agg(
        *[F.sum(F.when(age < h, revenue).otherwise(F.lit(0.0))).alias(f"d{h}") for h in horizons],
        F.sum(F.when(age == 0, F.col("daily_active_users")).otherwise(F.lit(0))).alias("users_d0"))
    observed = F.least(F.datediff(as_date(as_of), F.col("install_date")) + 1, F.lit(TARGET_HORIZON))
    return curves.withColumn("observed_days", observed).where(F.col("observed_days") >= 1)


def _basis(observed: Column) -> Column:
    expr = F.lit(None).cast("int")
    for h in BASIS_HORIZONS:
        expr = F.when(observed >= h, F.lit(h)).otherwise(expr)
    return expr


def _at_horizon(h: Column) -> Column:
    expr = F.lit(None).cast("double")
    for b in BASIS_HORIZONS:
        expr = F.when(h == b, F.col(f"d{b}")).otherwise(expr)
    return expr


def growth_totals(curves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per campaign, of all) revenue, first-day users and later growth of mature cohorts at each horizon."""
    mature = curves.where(F.col("observed_days") >= TARGET_HORIZON)
    stacked = mature.select("campaign_name", "users_d0", F.explode(F.array(*[
        F.struct(F.lit(h).alias("basis_horizon"), F.col(f"d{h}").alias("revenue"),
                 (F.col(f"d{TARGET_HORIZON}") - F.col(f"d{h}")).alias("growth")) for h in BASIS_HORIZONS])).alias("b"))
    stacked = stacked.select("campaign_name", "users_d0", "b.*")
    totals = lambda of: [F.sum("revenue").alias(f"{of}_revenue"), F.sum("users_d0").alias(f"{of}_users"),
                         F.sum("growth").alias(f"{of}_growth"), F.count(F.lit(1)).alias(f"{of}_cohorts")]
    return (stacked.groupBy("campaign_name", "basis_horizon").agg(*totals("own")),
            stacked.groupBy("basis_horizon").agg(*totals("all")))


def with_growth(cohorts: DataFrame, curves: DataFrame, held_out: bool = False) -> DataFrame:
    """``cohorts`` with the ``growth`` expected after their ``basis_horizon``, given ``revenue_to_date``.

    With ``held_out``, each cohort is mature, has its real growth in ``actual_growth``, and is taken out
    of the totals first.
    """
    own, everyone = growth_totals(curves)
    own = own.withColumnsRenamed({"campaign_name": "own_name", "basis_horizon": "own_horizon"})
    joined = (cohorts.join(own, F.col("campaign_name").eqNullSafe(F.col("own_name"))
                           & (F.col("basis_horizon") == F.col("own_horizon")), "left")
              .join(F.broadcast(everyone), "basis_horizon", "left"))  # a row for each horizon
    one = {"revenue": "revenue_to_date", "users": "users_d0", "growth": "actual_growth"}

    def total(of: str, what: str) -> Column:
        value = F.coalesce(F.col(f"{of}_{what}"), F.lit(0))
        return value - (F.lit(1) if what == "cohorts" else F.col(one[what])) if held_out else value

    def rate(per: str) -> Column:
        share = PRIOR_COHORTS / total("all", "cohorts")  # what PRIOR_COHORTS average cohorts hold of all
        blend = lambda what: total("own", what) + F.coalesce(F.when(total("all", "cohorts") > 0, share), F.lit(0)) * total("all", what)
        return F.coalesce(F.try_divide(blend("growth"), blend(per)), F.lit(0.0))

    growth = (F.col("revenue_to_date") * rate("revenue") + F.col("users_d0") * rate("users")) / 2
    return joined.withColumn("growth", growth).select(*cohorts.columns, "growth")


def ltv_d30_forecast(cells: DataFrame, campaigns: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Forecast (or, for mature cohorts, actual) day-30 revenue per campaign cohort."""
    curves = materialize(campaign_cohort_curves(cells, campaigns, as_of))
    mature = F.col("observed_days") >= TARGET_HORIZON
    cohorts = (curves.withColumn("basis_horizon", F.when(~mature, _basis(F.col("observed_days"))))
               .withColumn("revenue_to_date", F.when(mature, F.col(f"d{TARGET_HORIZON}")).otherwise(_at_horizon(F.col("basis_horizon")))))
    return with_growth(cohorts, curves).select(
        "campaign_name", "install_date", F.col("observed_days").cast("int"), "users_d0", F.col("basis_horizon").cast("int"),
        "revenue_to_date", F.when(~mature, F.col("growth")).alias("expected_growth"),
        (F.col("revenue_to_date") + F.when(mature, 0.0).otherwise(F.col("growth"))).alias("forecast_d30"), mature.alias("is_actual"))


def backtest(cells: DataFrame, campaigns: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """The forecast's error on every mature cohort at each horizon, the cohort itself left out.

    ``mae`` is the mean absolute error of the forecast and ``naive_mae`` that of "no further growth".
    """
    curves = materialize(campaign_cohort_curves(cells, campaigns, as_of).where(F.col("observed_days") >= TARGET_HORIZON))
    known = curves.withColumn("basis_horizon", F.explode(F.array(*[F.lit(h) for h in BASIS_HORIZONS])))
    known = known.withColumn("revenue_to_date", _at_horizon(F.col("basis_horizon"))).withColumn(
        "actual_growth", F.col(f"d{TARGET_HORIZON}") - F.col("revenue_to_date"))
    return (with_growth(known, curves, held_out=True).groupBy("basis_horizon")
            .agg(F.count(F.lit(1)).alias("cohorts"), F.avg(F.abs(F.col("growth") - F.col("actual_growth"))).alias("mae"),
                 F.avg(F.abs("actual_growth")).alias("naive_mae")))


def run_ltv_d30_forecast(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    cells = cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps, as_of=as_of)
    return ltv_d30_forecast(cells, t.campaigns, as_of)


def run_forecast_backtest(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    cells = cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps, as_of=as_of)
    return backtest(cells, t.campaigns, as_of)
