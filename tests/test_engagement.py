"""Engagement reports against their expected-result SQL."""

import pytest

from cohortflow.plans import engagement
from cohortflow.plans import engagement_sql as sql

CASES = [
    ("run_retention_matrix", "RETENTION_MATRIX_SQL"),
    ("run_cohort_iap_revenue_per_install", "COHORT_IAP_REVENUE_PER_INSTALL_SQL"),
    ("run_payer_conversion_d7", "PAYER_CONVERSION_D7_SQL"),
    ("run_day_n_retention", "DAY_N_RETENTION_SQL"),
    ("run_new_users_daily", "NEW_USERS_DAILY_SQL"),
    ("run_unique_sessions_daily", "UNIQUE_SESSIONS_DAILY_SQL"),
    ("run_daily_active_users", "DAILY_ACTIVE_USERS_SQL"),
    ("run_iap_revenue_by_product", "IAP_REVENUE_BY_PRODUCT_SQL"),
    ("run_arpdau_daily", "ARPDAU_DAILY_SQL"),
    ("run_dimension_values", "DIMENSION_VALUES_SQL"),
]


@pytest.mark.parametrize("runner,query", CASES)
def test_matches_expected_sql(spark, tables_dir, compare, runner, query):
    compare(getattr(engagement, runner)(spark, tables_dir), getattr(sql, query))


def test_revenue_never_falls_with_age(spark, tables_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = engagement.run_cohort_iap_revenue_per_install(spark, tables_dir)
    w = Window.partitionBy("install_date", "app_id").orderBy("age")
    falls = df.withColumn("prev", F.lag("revenue").over(w)).where(F.col("revenue") < F.col("prev"))
    assert falls.count() == 0
