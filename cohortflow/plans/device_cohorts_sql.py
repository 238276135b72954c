"""SQL (DuckDB dialect) stating the expected result of the measured device cohorts."""

DEVICE_AD_REVENUE_COHORTS_SQL = """
WITH opens AS (
  SELECT advertising_id, acquired_at, source_campaign_id FROM device_events
  WHERE event = 'open' AND advertising_id <> '00000000-0000-0000-0000-000000000000'
),
installs AS (
  SELECT advertising_id, CAST(timezone('UTC', acquired_at) AS DATE) AS install_date,
         min(source_campaign_id) AS source_campaign_id
  FROM opens o
  WHERE acquired_at = (SELECT min(acquired_at) FROM opens p WHERE p.advertising_id = o.advertising_id)
  GROUP BY ALL
),
paid AS (
  SELECT i.*, r.revenue, date_diff('day', install_date,
         try_strptime(split_part(r.shard_name, '_', 1), '%Y-%m-%d')::DATE) AS age
  FROM installs i LEFT JOIN user_ad_revenue r USING (advertising_id)
)
SELECT install_date, source_campaign_id, count(DISTINCT advertising_id) AS installs,
       coalesce(sum(revenue) FILTER (age < 1), 0) AS revenue_d1,
       coalesce(sum(revenue) FILTER (age < 7), 0) AS revenue_d7,
       coalesce(sum(revenue) FILTER (age < 14), 0) AS revenue_d14,
       coalesce(sum(revenue) FILTER (age < 30), 0) AS revenue_d30,
       coalesce(sum(revenue), 0) AS revenue_total,
       coalesce(sum(revenue), 0) / count(DISTINCT advertising_id) AS revenue_per_install
FROM paid GROUP BY install_date, source_campaign_id"""
