"""Growth reports, version history, revenue reconciliation and payer prediction."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortflow.loads import history, jobs_sql
from cohortflow.plans import growth, growth_sql, payers, reconciliation

CASES = [(growth.run_weekly_growth_accounting, growth_sql.WEEKLY_GROWTH_ACCOUNTING_SQL),
         (growth.run_onboarding_funnel, growth_sql.ONBOARDING_FUNNEL_SQL),
         (reconciliation.run_reconcile_device_revenue, reconciliation.RECONCILE_DEVICE_REVENUE_SQL),
         (history.run_ad_revenue_history, jobs_sql.AD_REVENUE_HISTORY_SQL)]
EVENTS = ("app_id string, advertising_id string, developer_device_id string, event string, event_type string, "
          "purchase_state int, revenue bigint, acquired_at timestamp, created_at timestamp, loaded_at timestamp")


def events(spark, rows):
    """Events made up for the tests from ``(app, device, event, time)``."""
    return spark.createDataFrame([(a, d, None, e, e, 0, 100, dt.datetime(2024, 5, 1), t, t) for a, d, e, t in rows], EVENTS)


@pytest.mark.parametrize("runner,query", CASES, ids=[r.__name__ for r, _ in CASES])
@pytest.mark.parametrize("tables", ["tables_dir", "odd_dir"])
def test_matches_expected_sql(spark, compare, request, runner, query, tables):
    folder = request.getfixturevalue(tables)
    compare(runner(spark, folder), query, folder)


def test_weeks_without_activity_count_lost_users(spark):
    df = events(spark, [("a", "x", "open", dt.datetime(2024, 5, d)) for d in (1, 2, 21)] + [
        ("a", "y", "open", dt.datetime(2024, 5, 7)), ("a", None, "open", dt.datetime(2024, 5, 7))])
    got = [tuple(r)[2:] for r in growth.weekly_growth(df.union(df), "2024-05-31").orderBy("week_start").collect()]
    assert got == [(1, 1, 0, 0, 0), (1, 1, 0, 0, 1), (0, 0, 0, 0, 1), (1, 0, 0, 1, 0), (0, 0, 0, 0, 1)]
    assert growth.weekly_growth(df.limit(0)).count() == 0


def test_steps_count_in_order_only(spark):
    at = lambda minute: dt.datetime(2024, 5, 2, 10) + dt.timedelta(minutes=minute)
    df = events(spark, [
        ("a", "all at once", e, at(0)) for e in growth.FUNNEL[1:]] + [
        ("a", "over hours", e, at(70 * i)) for i, e in enumerate(growth.FUNNEL[1:])] + [
        ("a", "backwards", e, at(-i)) for i, e in enumerate(growth.FUNNEL[1:])] + [("a", "only installed", "purchase", None)])
    got = growth.onboarding_funnel(df.union(df)).orderBy("step").collect()
    assert [r["users"] for r in got] == [4, 3, 2, 2, 2]
    assert [r["event"] for r in got] == list(growth.FUNNEL) and got[1]["share"] == 0.75


def test_a_returning_value_is_a_new_version(spark):
    at = lambda day: dt.datetime(2024, 5, day)
    feed = spark.createDataFrame([(1, v, at(d)) for d, v in enumerate([5, 5, None, None, 5], 1)] + [(2, 7, at(3))],
                                 "id int, value int, loaded_at timestamp")
    got = history.versions(feed.union(feed), "id", ["value"]).orderBy("id", "valid_from").collect()
    assert [tuple(r) for r in got] == [(1, 5, at(1), at(3)), (1, None, at(3), at(5)), (1, 5, at(5), None), (2, 7, at(3), None)]


def test_payers_are_told_apart_from_what_was_known(spark, tables_dir):
    at = dt.date(2024, 5, 1)
    source = spark.read.parquet(f"{tables_dir}/device_events.parquet")
    known = source.where("created_at < '2024-05-01' AND loaded_at < '2024-05-01'")
    rows = lambda df: {tuple(r)[:2]: round(r[2], 6) for r in payers.predict_payers(df, at).collect()}
    got = rows(source)
    assert got == rows(known.union(known)), "later and repeated rows have no influence"
    bought = {tuple(r) for r in source.where(
        "event_type = 'purchase' AND purchase_state IN (0, 3) AND created_at >= '2024-05-01' AND created_at < '2024-05-31'")
        .select("app_id", F.coalesce("advertising_id", "developer_device_id")).distinct().collect()} & set(got)
    pairs = [(got[b], got[o]) for b in bought for o in set(got) - bought]
    assert sum((b > o) + (b == o) / 2 for b, o in pairs) / len(pairs) > 0.75
    assert rows(source.limit(0)) == {}
    nobody = rows(source.where("event_type <> 'purchase'"))
    assert len(set(nobody.values())) == 1 and 0 < min(nobody.values()) < 0.1


def test_payers_are_predicted_in_a_session_that_observed_rows(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("rows")).collect()
    assert observed.get["rows"] == 3
    rows = [("a", f"player {n}", "open", dt.datetime(2024, 3, 1 + n)) for n in range(20)]
    rows += [("a", f"player {n}", "purchase", dt.datetime(2024, 4, 10)) for n in range(10, 20)]
    got = {r["device"]: r["payer_probability"] for r in payers.predict_payers(events(spark, rows), dt.date(2024, 5, 1)).collect()}
    assert len(got) == 20 and all(0 <= p <= 1 for p in got.values())
