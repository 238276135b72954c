"""Campaign reports against their expected-result SQL."""

import datetime as dt

import pytest

from cohortflow.plans import campaigns

CASES = [
    ("run_network_spend_totals", "NETWORK_SPEND_TOTALS_SQL"),
    ("run_attribution_totals", "ATTRIBUTION_TOTALS_SQL"),
    ("run_spend_vs_revenue_by_network", "SPEND_VS_REVENUE_BY_NETWORK_SQL"),
    ("run_cost_per_install", "COST_PER_INSTALL_SQL"),
    ("run_advertiser_report", "ADVERTISER_REPORT_SQL"),
    ("run_campaign_name_blend_coverage", "CAMPAIGN_NAME_BLEND_COVERAGE_SQL"),
]


def test_blend_is_published_as_view(spark, tables_dir):
    campaigns.run_blended_campaign_report(spark, tables_dir)
    assert spark.catalog.tableExists("blended_campaign_report")


def test_blend_and_return_on_spend_by_hand(spark):
    """Rows meet on country, site, campaign name and date; NULLs never do, and cohorts may be missing."""
    one, two = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    keys = "country string, site_id string, campaign_name string, date date"
    measures = ", ".join(f"{m} bigint" for m in campaigns.ATTRIBUTION_MEASURES)

    def attributed(*key, spend):
        return (*key, "net", "game", *[spend if m == "reported_spend" else 1 for m in campaigns.ATTRIBUTION_MEASURES])

    attribution = spark.createDataFrame(
        [attributed("US", "7", "A", one, spend=500), attributed("FR", "7", "A", one, spend=300),
         attributed("US", "7", "A", two, spend=0), attributed("US", "7", "B", one, spend=900),
         attributed(None, "7", "A", one, spend=50)], f"{keys}, ad_network_name string, game_name string, {measures}")
    spend = spark.createDataFrame(
        [("US", "7", "A", one, "app", "ios", 4.5, 1, 2, 3, 4), ("FR", "7", "A", one, "app", "ios", 1.5, 1, 2, 3, 4),
         ("US", "7", "A", two, "app", "ios", 0.5, 1, 2, 3, 4), (None, "7", "A", one, "app", "ios", 9.5, 1, 2, 3, 4)],
        f"{keys}, application_name string, os string, spend_is double, completions_is bigint, impressions_is bigint, "
        "clicks_is bigint, installs_is bigint")
    horizons = spark.createDataFrame([("US", "7", "A", one, 2.0, 4.0), ("US", "7", "A", two, 1.0, 1.0), ("DE", "7", "A", one, 7.0, 7.0)],
                                     f"{keys}, cohort_revenue_d7 double, cohort_revenue_total double")
    blended = campaigns.blended_campaign_report(attribution, spend, horizons)
    assert blended.columns[:2] == ["application_name", "os"] and blended.columns[-1] == "cohort_revenue_total"
    got = {(r["country"], r["date"].day): (r["reported_spend"], r["spend_is"], r["cohort_revenue_d7"]) for r in blended.collect()}
    assert got == {("US", 1): (500, 4.5, 2.0), ("FR", 1): (300, 1.5, None), ("US", 2): (0, 0.5, 1.0)}
    roas = sorted(map(tuple, campaigns.roas_by_campaign(blended).collect()))
    assert roas == [("A", one, 8.0, 2.0, 0.25), ("A", two, 0.0, 1.0, None)]
