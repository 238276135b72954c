"""Approximate dashboards stay within their error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from cohortflow.functions.columns import day_of, device_key, is_open
from cohortflow.plans import approx
from cohortflow.plans.engagement import counted_purchases


def _within(est, exact, rel, small_limit, small_abs):
    if exact < small_limit:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_daily_active_users_within_5_percent(spark, tables_dir):
    ev = spark.read.parquet(f"{tables_dir}/device_events.parquet")
    est = approx.approx_daily_active_users(ev)
    exact = (ev.where(is_open()).groupBy(day_of("created_at").alias("date"), "app_id", "country")
             .agg(F.count_distinct(device_key()).alias("exact")))
    rows = est.join(exact, [est["date"].eqNullSafe(exact["date"]),
                            est["app_id"].eqNullSafe(exact["app_id"]),
                            est["country"].eqNullSafe(exact["country"])], "full").collect()
    assert rows and len(rows) == est.count() == exact.count()
    for r in rows:
        assert _within(r["dau_estimate"], r["exact"], 0.05, 20, 1), r


def test_devices_per_country_within_2_percent(spark, tables_dir):
    ev = spark.read.parquet(f"{tables_dir}/device_events.parquet")
    est = {r["country"]: r["devices_estimate"] for r in approx.approx_devices_per_country(ev).collect()}
    exact = {r["country"]: r["n"] for r in
             ev.groupBy("country").agg(F.count_distinct("advertising_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert _within(est[k], n, 0.02, 50, 1), (k, est[k], n)


def test_quantiles_rank_within_1_percent(spark, tables_dir):
    ev = spark.read.parquet(f"{tables_dir}/device_events.parquet")
    out = approx.approx_purchase_revenue_quantiles(ev).collect()
    values = counted_purchases(ev).where(F.col("revenue").isNotNull())
    by_country = {}
    for r in values.select("country", "revenue").collect():
        by_country.setdefault(r["country"], []).append(r["revenue"])
    assert {r["country"] for r in out} == set(by_country)
    for r in out:
        vals = sorted(by_country[r["country"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, (r, col)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r, col)


def test_weekly_rollup_of_daily_sketches(spark, tables_dir):
    ev = spark.read.parquet(f"{tables_dir}/device_events.parquet")
    weekly = approx.rollup_active_devices(
        approx.daily_device_sketches(ev).withColumn("week", F.date_trunc("week", "date")),
        "week", "app_id")
    exact = (ev.where(is_open())
             .groupBy(F.date_trunc("week", day_of("created_at")).alias("week"), "app_id")
             .agg(F.count_distinct(device_key()).alias("exact")))
    rows = weekly.join(exact, [weekly["week"].eqNullSafe(exact["week"]),
                               weekly["app_id"].eqNullSafe(exact["app_id"])]).collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert _within(r["devices_estimate"], r["exact"], 0.05, 20, 1), r


def test_monthly_devices_are_within_their_error(spark, tables_dir):
    ev = spark.read.parquet(f"{tables_dir}/device_events.parquet").where(is_open() & F.col("created_at").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in ev.groupBy(F.to_date(F.date_trunc("month", day_of("created_at"))), "app_id")
             .agg(F.count_distinct(device_key())).collect()}
    got = {(r["month"], r["app_id"]): r["devices_estimate"] for r in approx.monthly_active_devices(ev).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
