"""Results stay exact when one advertising id holds a third of all rows.

The skewed tables are made for the test from the sample tables: every third
event row and revenue row is given the all-zero advertising id of
limit-ad-tracking devices.
"""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortflow.plans import cohorts, cohorts_sql, engagement, engagement_sql

ZERO_ID = "00000000-0000-0000-0000-000000000000"
HOT_TABLES = ("device_events", "user_ad_revenue")
COPIED = ("publisher_apps", "daily_ad_revenue", "campaigns")


@pytest.fixture(scope="module")
def skewed_dir(tables_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("skewed")
    for name in HOT_TABLES + COPIED:
        table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
        if name in HOT_TABLES:
            every_third = pa.array([i % 3 == 0 for i in range(table.num_rows)])
            ids = pc.if_else(every_third, pa.scalar(ZERO_ID), table["advertising_id"])
            table = table.set_column(table.schema.get_field_index("advertising_id"),
                                     "advertising_id", ids)
        pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return str(out)


CASES = [
    (cohorts.run_revenue_per_install, cohorts_sql.REVENUE_PER_INSTALL_SQL),
    (cohorts.run_device_ad_revenue, cohorts_sql.DEVICE_AD_REVENUE_SQL),
    (cohorts.run_cohort_metrics, cohorts_sql.COHORT_METRICS_SQL),
    (engagement.run_retention_matrix, engagement_sql.RETENTION_MATRIX_SQL),
    (engagement.run_day_n_retention, engagement_sql.DAY_N_RETENTION_SQL),
    (engagement.run_daily_active_users, engagement_sql.DAILY_ACTIVE_USERS_SQL),
]


@pytest.mark.parametrize("runner,query", CASES, ids=[r.__name__ for r, _ in CASES])
def test_hot_id_results_match(spark, skewed_dir, compare, runner, query):
    compare(runner(spark, skewed_dir), query, skewed_dir)


def test_the_hot_id_is_hot(skewed_dir):
    t = pq.read_table(os.path.join(skewed_dir, "device_events.parquet"))
    share = pc.sum(pc.equal(t["advertising_id"], ZERO_ID)).as_py() / t.num_rows
    assert share > 0.33
