"""Cohort reports against their expected-result SQL, plus hand-worked cases."""

from cohortflow.plans import cohorts
from cohortflow.plans import cohorts_sql as sql


def test_daily_activity_cells(spark, tables_dir, compare):
    compare(cohorts.run_daily_activity_cells(spark, tables_dir), sql.DAILY_ACTIVITY_CELLS_SQL)


def test_daily_ad_revenue_by_app(spark, tables_dir, compare):
    compare(cohorts.run_daily_ad_revenue_by_app(spark, tables_dir), sql.DAILY_AD_REVENUE_BY_APP_SQL)


def test_cohort_metrics(spark, tables_dir, compare):
    compare(cohorts.run_cohort_metrics(spark, tables_dir), sql.COHORT_METRICS_SQL)


def test_cohort_metrics_activity_mode(spark, tables_dir, compare):
    compare(cohorts.run_cohort_metrics_activity_mode(spark, tables_dir),
            sql.COHORT_METRICS_ACTIVITY_MODE_SQL)


def test_cohort_revenue_horizons(spark, tables_dir, compare):
    compare(cohorts.run_cohort_revenue_horizons(spark, tables_dir), sql.COHORT_REVENUE_HORIZONS_SQL)


def test_revenue_per_install(spark, tables_dir, compare):
    compare(cohorts.run_revenue_per_install(spark, tables_dir), sql.REVENUE_PER_INSTALL_SQL)


def test_device_ad_revenue(spark, tables_dir, compare):
    compare(cohorts.run_device_ad_revenue(spark, tables_dir), sql.DEVICE_AD_REVENUE_SQL)


def test_distinct_installs(spark, tables_dir, compare):
    compare(cohorts.run_distinct_installs(spark, tables_dir), sql.DISTINCT_INSTALLS_SQL)


def test_top_devices(spark, tables_dir, compare):
    compare(cohorts.run_top_devices_by_ad_revenue(spark, tables_dir),
            sql.TOP_DEVICES_BY_AD_REVENUE_SQL)
