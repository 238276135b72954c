"""Day-30 forecast: mature cohorts report actuals, held-out forecasts beat no growth."""

from pyspark.sql import functions as F

from cohortflow.plans import forecast
from cohortflow.plans.cohorts import cohort_metrics


def _inputs(spark, tables_dir):
    t = {n: spark.read.parquet(f"{tables_dir}/{n}.parquet")
         for n in ("device_events", "daily_ad_revenue", "publisher_apps", "campaigns")}
    cells = cohort_metrics(t["device_events"], t["daily_ad_revenue"], t["publisher_apps"])
    return cells, t["campaigns"]


def test_forecast_shape_and_actuals(spark, tables_dir):
    out = forecast.run_ltv_d30_forecast(spark, tables_dir)
    assert out.count() > 0
    bad = out.where(F.col("is_actual") & (F.col("forecast_d30") != F.col("revenue_to_date")))
    assert bad.count() == 0
    assert out.where(F.col("forecast_d30") < 0).count() == 0
    young = out.where(~F.col("is_actual"))
    assert young.where(F.col("basis_horizon").isNull()).count() == 0


def test_backtest_beats_no_growth(spark, tables_dir):
    cells, campaigns = _inputs(spark, tables_dir)
    rows = forecast.backtest(cells, campaigns).collect()
    assert sorted(r["basis_horizon"] for r in rows) == list(forecast.BASIS_HORIZONS)
    assert len({r["cohorts"] for r in rows}) == 1 and rows[0]["cohorts"] > 0
    assert sum(r["mae"] for r in rows) < sum(r["naive_mae"] for r in rows)


def test_growth_follows_revenue_and_users(spark):
    """By hand: three mature cohorts of 10 users earn 10 by each horizon and 20 more by day 30."""
    horizons = ", ".join(f"d{h} double" for h in (*forecast.BASIS_HORIZONS, 30))
    curves = spark.createDataFrame([("x", 30, 10, *[10.0] * 8, 30.0)] * 3, f"campaign_name string, observed_days int, users_d0 int, {horizons}")
    young = spark.createDataFrame([("x", 7, 10.0, 10), ("new", 7, 10.0, 10), (None, 7, 0.0, 10), ("x", 7, 0.0, 0)],
                                  "campaign_name string, basis_horizon int, revenue_to_date double, users_d0 int")
    assert sorted(r["growth"] for r in forecast.with_growth(young, curves).collect()) == [0, 10, 20, 20]
    assert {r["growth"] for r in forecast.with_growth(young, curves.limit(0)).collect()} == {0}
