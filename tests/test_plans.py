"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

import datetime as dt

import pytest
from cohortflow.plans import approx, campaigns, cohorts


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_window_is_pushed_and_columns_pruned(spark, tables_dir):
    plan = plan_of(cohorts.run_daily_activity_cells(spark, tables_dir))
    assert "GreaterThanOrEqual(created_at," in plan and "LessThan(created_at," in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("ip_address", "creative_name", "os_version", "bundle_id"):
        assert unused not in scan


def test_windows_are_partitioned(spark, tables_dir):
    plan = plan_of(cohorts.run_daily_activity_cells(spark, tables_dir))
    assert "SinglePartition" not in plan
