"""Laws the reports promise, checked on the sample tables."""

from pyspark.sql import functions as F

from cohortflow.plans import cohorts
from cohortflow.sources.tables import Tables


def test_activity_mode_conserves_revenue(spark, tables_dir):
    t = Tables(spark, tables_dir)
    cells = cohorts.daily_activity_cells(t.device_events)
    alloc = cohorts.cohort_metrics(t.device_events, t.daily_ad_revenue, t.publisher_apps,
                                   revenue_date="activity")
    day = F.date_add("install_date", F.col("days_since_install"))
    per_day = (alloc.groupBy(day.alias("date"), "app_id", "country")
               .agg(F.sum("publisher_ad_revenue").alias("allocated")))
    ad = cohorts.daily_ad_revenue_by_app(t.daily_ad_revenue, t.publisher_apps)
    with_sessions = (cells.where(F.col("country").isNotNull()).groupBy(
        F.col("created_date").alias("date"), "app_id", "country").agg(F.sum("sessions").alias("s"))
        .where(F.col("s") > 0))
    expected = ad.join(with_sessions, ["date", "app_id", "country"])
    joined = expected.join(per_day, ["date", "app_id", "country"], "left").collect()
    assert joined
    for r in joined:
        assert r["allocated"] is not None
        assert abs(r["allocated"] - r["revenue"] / 100.0) < 1e-6 * max(1.0, r["revenue"]), r


def test_horizons_never_fall(spark, tables_dir):
    df = cohorts.run_cohort_revenue_horizons(spark, tables_dir)
    cols = [f"cohort_revenue_d{n}" for n in (1, 2, 3, 4, 5, 6, 7, 14, 30)] + ["cohort_revenue_total"]
    bad = None
    for a, b in zip(cols, cols[1:]):
        cond = F.col(a).isNotNull() & (F.coalesce(F.col(b), F.lit(-1.0)) < F.col(a) - 1e-9)
        bad = cond if bad is None else bad | cond
    assert df.where(bad).count() == 0


def test_new_users_sum_to_all_users(spark, tables_dir):
    from cohortflow.plans import engagement
    ev = Tables(spark, tables_dir).device_events
    total = engagement.new_users_daily(ev).agg(F.sum("new_users")).first()[0]
    users = ev.select("app_id", F.coalesce("advertising_id", "developer_device_id").alias("d")) \
        .where(F.col("d").isNotNull()).distinct().count()
    assert total == users
