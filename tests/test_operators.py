"""Hand-worked cases for the merge, increment and allocation rules.

Every row below is made up for the test; odd rows (NULL keys, repeated keys,
tied cursors, empty increments) are included on purpose.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.dedupe import latest_per_key, latest_rows_per_key
from cohortflow.operators.merge import (align_to, normalize_columns, replace_by_key,
                                        replace_dates, upsert, upsert_if_newer)
from cohortflow.plans.cohorts import cohort_metrics, cohort_revenue_horizons, revenue_per_install


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_upsert_replaces_whole_rows_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    inc = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert rows(upsert(target, inc, ["k"]), "k", "v") == [(1, "a"), (2, None), (3, "c")]


def test_upsert_null_keys_match_only_when_null_safe(spark):
    target = spark.createDataFrame([(None, "a")], "k int, v string")
    inc = spark.createDataFrame([(None, "b")], "k int, v string")
    assert rows(upsert(target, inc, ["k"]), "k", "v") == [(None, "b")]
    assert rows(upsert(target, inc, ["k"], null_safe=False), "k", "v") == [(None, "a"), (None, "b")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    inc = spark.createDataFrame([(2, "x"), (3, "c"), (3, "c")], "k int, v string")
    once = upsert(target, inc.dropDuplicates(), ["k"])
    twice = upsert(once, inc.dropDuplicates(), ["k"])
    assert rows(once, "k", "v") == rows(twice, "k", "v")


def test_upsert_latest_keeps_ties(spark):
    target = spark.createDataFrame([(1, 1, "old")], "k int, t int, v string")
    inc = spark.createDataFrame([(1, 2, "x"), (1, 3, "y"), (1, 3, "z")], "k int, t int, v string")
    out = upsert(target, inc, ["k"], order_by="t", keep_ties=True)
    assert rows(out, "k", "t", "v") == [(1, 3, "y"), (1, 3, "z")]


def test_upsert_if_newer_ignores_older_and_replays(spark):
    target = spark.createDataFrame([(1, 5, "new")], "k int, t int, v string")
    late = spark.createDataFrame([(1, 3, "old"), (2, 1, "b")], "k int, t int, v string")
    once = upsert_if_newer(target, late, ["k"], "t")
    assert rows(once, "k", "t", "v") == [(1, 5, "new"), (2, 1, "b")]
    assert rows(upsert_if_newer(once, late, ["k"], "t"), "k", "t", "v") == rows(once, "k", "t", "v")


def test_replace_dates(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    target = spark.createDataFrame([(d1, "a"), (d2, "b"), (d2, "c")], "date date, v string")
    inc = spark.createDataFrame([(d2, "x"), (d3, "y")], "date date, v string")
    assert rows(replace_dates(target, inc), "date", "v") == [(d1, "a"), (d2, "x"), (d3, "y")]
    empty = inc.where(F.lit(False))
    assert rows(replace_dates(target, empty), "date", "v") == rows(target, "date", "v")


def test_replace_dates_rejects_null_dates(spark):
    target = spark.createDataFrame([(dt.date(2024, 1, 1), "a")], "date date, v string")
    inc = spark.createDataFrame([(None, "x")], "date date, v string")
    with pytest.raises(ValueError):
        replace_dates(target, inc)


def test_replace_by_key_with_repeats(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k int, v string")
    inc = spark.createDataFrame([(1, "x"), (1, "y"), (None, "m")], "k int, v string")
    assert rows(replace_by_key(target, inc, ["k"]), "k", "v") == \
        [(1, "x"), (1, "y"), (2, "c"), (None, "m")]


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, None, "c"), (2, 1, "d")],
                               "k int, t int, v string")
    assert rows(latest_per_key(df, ["k"], "t"), "k", "t", "v") == [(1, 2, "b"), (2, 1, "d")]
    ties = spark.createDataFrame([(None, 2, "a"), (None, 2, "b"), (None, 1, "c")],
                                 "k int, t int, v string")
    assert rows(latest_rows_per_key(ties, ["k"], "t"), "v") == [("a",), ("b",)]


def test_align_to_target_schema(spark):
    from pyspark.sql.types import DateType, LongType, StructField, StructType
    inc = spark.createDataFrame([("2024-01-05", 7, "x"), ("bad", 8, "y")], "date string, n int, extra string")
    schema = StructType([StructField("date", DateType()), StructField("n", LongType())])
    out = align_to(inc, schema)
    assert out.columns == ["date", "n"]
    assert rows(out, "date", "n") == [(None, 8), (dt.date(2024, 1, 5), 7)]
    with pytest.raises(ValueError):
        align_to(inc.drop("n"), schema)


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Site ID (raw)` int, applicationId int")
    assert normalize_columns(df).columns == ["site_id_raw_", "applicationid"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


EVENT_SCHEMA = ("id bigint, created_at timestamp, acquired_at timestamp, event string, "
                "event_type string, purchase_state int, revenue bigint, advertising_id string, "
                "developer_device_id string, source_campaign_id string, site_id string, "
                "app_id string, country string")


def _ts(day, hour=12):
    return dt.datetime(2024, 1, day, hour)


def test_allocation_case(spark):
    """Two users, two days: install-date and activity-date allocation differ."""
    a, b = "dev-a", "dev-b"
    ev = spark.createDataFrame([
        (1, _ts(1), _ts(1, 1), "open", "open", None, None, a, None, "c", "s", "app", "US"),
        (2, _ts(2), _ts(1, 1), "open", "open", None, None, a, None, "c", "s", "app", "US"),
        (3, _ts(2), _ts(2, 1), "open", "open", None, None, b, None, "c", "s", "app", "US"),
        (4, _ts(2), _ts(1, 1), "purchase", "purchase", 0, 499, a, None, "c", "s", "app", "US"),
        (5, _ts(2), _ts(1, 1), "purchase", "purchase", 1, 999, a, None, "c", "s", "app", "US"),
        (5, _ts(2), _ts(1, 1), "purchase", "purchase", 1, 999, a, None, "c", "s", "app", "US"),
        (6, _ts(2), _ts(1, 1), "open", "open", None, None, None, None, "c", "s", "app", None),
    ], EVENT_SCHEMA)
    ad = spark.createDataFrame([
        (10, dt.date(2024, 1, 1), "pa", "US", 1000, _ts(3)),
        (11, dt.date(2024, 1, 2), "pa", "US", 1500, _ts(3)),
        (11, dt.date(2024, 1, 2), "pa", "US", 2000, _ts(4)),
    ], "id bigint, date date, publisher_app_id string, country string, revenue bigint, loaded_at timestamp")
    pubs = spark.createDataFrame([("pa", "app")], "id string, app_id string")
    cols = ("install_date", "days_since_install", "publisher_ad_revenue", "iap_revenue",
            "daily_active_users")
    install = rows(cohort_metrics(ev, ad, pubs, as_of="2024-01-31"), *cols)
    assert install == [(dt.date(2024, 1, 1), 0, 10.0, 0.0, 1), (dt.date(2024, 1, 1), 1, 5.0, 4.99, 1),
                       (dt.date(2024, 1, 2), 0, 10.0, 0.0, 1)]
    activity = rows(cohort_metrics(ev, ad, pubs, as_of="2024-01-31", revenue_date="activity"), *cols)
    assert [r[2] for r in activity] == [10.0, 10.0, 10.0]
    campaigns = spark.createDataFrame([("c", "camp")], "id string, name string")
    h = cohort_revenue_horizons(cohort_metrics(ev, ad, pubs, as_of="2024-01-31"), campaigns)
    first = h.where(F.col("date") == dt.date(2024, 1, 1)).first()
    assert first["cohort_revenue_d1"] == pytest.approx(10.0)
    assert first["cohort_revenue_d2"] == pytest.approx(19.99)
    assert first["cohort_revenue_total"] == pytest.approx(19.99)


def test_horizon_edge(spark):
    cells = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 7, "s", "c", "app", "US", 2.0, 0.0, 1)],
        "install_date date, days_since_install int, site_id string, source_campaign_id string, "
        "app_id string, country string, publisher_ad_revenue double, iap_revenue double, "
        "daily_active_users bigint")
    campaigns = spark.createDataFrame([("c", "camp")], "id string, name string")
    r = cohort_revenue_horizons(cells, campaigns).first()
    assert [r[f"cohort_revenue_d{n}"] for n in range(1, 8)] == [None] * 7
    assert (r["cohort_revenue_d14"], r["cohort_revenue_d30"], r["cohort_revenue_total"]) == (2.0, 2.0, 2.0)


def test_revenue_per_install_case(spark):
    t = _ts(1)
    ev = spark.createDataFrame([
        (1, t, t, "open", "open", None, None, "A", None, "c", "s", "app", "US"),
        (2, t, t, "open", "open", None, None, "B", None, "c", "s", "app", "US"),
        (3, t, t, "open", "open", None, None, None, "dev", "c", "s", "app", "US"),
    ], EVENT_SCHEMA)
    rev = spark.createDataFrame([("A", 1.0), ("A", 2.0), (None, 9.0)], "advertising_id string, revenue double")
    r = revenue_per_install(ev, rev).first()
    assert (r["revenue"], r["installs"], r["revenue_per_install"]) == (3.0, 2, 1.5)


def test_upsert_refuses_repeated_keys_without_an_order(spark):
    target = spark.createDataFrame([("x", "old")], "k string, v string")
    inc = spark.createDataFrame([("x", "a"), ("x", "b"), (None, "c"), (None, "d")], "k string, v string")
    with pytest.raises(Exception, match="repeats a key"):
        upsert(target, inc, ["k"]).count()
    assert upsert(target, inc, ["k"], keep_ties=True).count() == 4
    unmatched = upsert(target, inc.where("v <> 'b'"), ["k"], null_safe=False)
    assert rows(unmatched.where("k IS NOT NULL"), "k", "v") == [("x", "a")] and unmatched.count() == 3


def test_rows_without_newer_versions_are_not_shuffled_by_key(spark):
    from cohortflow.operators.dedupe import drop_replaced_rows, latest_rows_per_key
    feed = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (1, 2, "tie"), (2, 1, "copy"), (2, 1, "copy"),
                                  (None, 1, "old"), (None, 3, "new"), (3, None, "no time")], "k int, t int, v string")
    for null_safe in (True, False):
        got = drop_replaced_rows(feed, ["k"], "t", null_safe)
        assert sorted(map(str, got.collect())) == sorted(map(str, latest_rows_per_key(feed, ["k"], "t", null_safe).collect()))
        assert "hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
