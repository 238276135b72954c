"""SQL (DuckDB dialect) stating the expected result for the vendor payload, mediation and quality queries."""

FLATTEN_MEDIATION_REPORT_SQL = """
SELECT fetched_at, date, appKey AS app_key, appName AS app_name, country, platform,
       adUnits AS ad_units, placement, e.revenue, e.impressions, e.eCPM AS ecpm,
       e.activeUsers AS active_users, e.engagedUsers AS engaged_users, e.clicks, e.completions,
       e.adSourceChecks AS ad_source_checks, e.adSourceResponses AS ad_source_responses,
       e.sessions, e.engagedSessions AS engaged_sessions
FROM (SELECT *, unnest(data) AS e FROM mediation_report)"""

_NEWEST = """
newest AS (
  SELECT * FROM mediation_report
  QUALIFY CAST(timezone('UTC', fetched_at) AS DATE)
        = max(CAST(timezone('UTC', fetched_at) AS DATE)) OVER (PARTITION BY date)
),
flat AS (
  SELECT try_strptime(date, '%Y-%m-%d')::DATE AS date, appKey AS app_key, country, platform,
         adUnits AS ad_units, placement, e.*
  FROM (SELECT *, unnest(data) AS e FROM newest)
)"""

MEDIATION_METRICS_SQL = f"""WITH {_NEWEST},
s AS (
  SELECT date, app_key, country, platform, ad_units, placement,
         sum(revenue) AS revenue, CAST(sum(impressions) AS BIGINT) AS impressions,
         CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(completions) AS BIGINT) AS completions,
         CAST(sum(adSourceChecks) AS BIGINT) AS ad_source_checks,
         CAST(sum(adSourceResponses) AS BIGINT) AS ad_source_responses,
         CAST(sum(activeUsers) AS BIGINT) AS active_users,
         CAST(sum(engagedUsers) AS BIGINT) AS engaged_users,
         CAST(sum(sessions) AS BIGINT) AS sessions,
         CAST(sum(engagedSessions) AS BIGINT) AS engaged_sessions
  FROM flat GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *,
  CASE WHEN impressions <> 0 THEN revenue * 1000.0 / impressions END AS ecpm,
  CASE WHEN active_users <> 0 THEN engaged_users / active_users END AS engaged_users_rate,
  CASE WHEN engaged_users <> 0 THEN impressions / engaged_users END AS impressions_per_engaged_user,
  CASE WHEN active_users <> 0 THEN revenue / active_users END AS revenue_per_active_user,
  CASE WHEN engaged_users <> 0 THEN revenue / engaged_users END AS revenue_per_engaged_user,
  CASE WHEN impressions <> 0 THEN clicks / impressions END AS click_through_rate,
  CASE WHEN impressions <> 0 THEN completions / impressions END AS completion_rate,
  CASE WHEN ad_source_checks <> 0 THEN ad_source_responses / ad_source_checks END
    AS ad_source_availability_rate,
  CASE WHEN sessions <> 0 THEN impressions / sessions END AS impressions_per_session,
  CASE WHEN engaged_sessions <> 0 THEN impressions / engaged_sessions END
    AS impression_per_engaged_sessions,
  CASE WHEN active_users <> 0 THEN sessions / active_users END AS sessions_per_active_user
FROM s"""

INCREMENT_DATES_SQL = """
SELECT DISTINCT try_strptime(date, '%Y-%m-%d')::DATE AS date FROM mediation_report
WHERE CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2024-05-20'"""

LOOKBACK_FROM_LATEST_SQL = """
WITH a AS (SELECT max(try_strptime(date, '%Y-%m-%d')::DATE) AS end_date FROM mediation_report)
SELECT CAST(end_date - INTERVAL 3 DAY AS DATE) AS start_date, end_date,
       strftime(end_date - INTERVAL 3 DAY, '%Y-%m-%dT00:00:00.000') || '/'
       || strftime(end_date, '%Y-%m-%dT00:00:00.000') AS interval
FROM a"""

_SERIES = """
SELECT fetched_at, {tag}, e.timestamp AS timestamp,
       try_strptime(substr(e.timestamp, 1, 10), '%Y-%m-%d')::DATE AS date,
       e.{payload}.country_code AS country_code, e.{payload}.game_id AS game_id,
       e.{payload}.value AS value
FROM (SELECT *, unnest(result) AS e FROM metric_series WHERE metric IN ({metrics}))"""

FLATTEN_EVENT_SERIES_SQL = _SERIES.format(tag="metric", payload="event",
                                          metrics="'new_users', 'session_unique'")

FLATTEN_RETENTION_SERIES_SQL = _SERIES.format(tag="since_days_ago", payload="result",
                                              metrics="'retention_retro'")

GAME_CATALOG_SQL = """
WITH e AS (
  SELECT unnest(result) AS e FROM metric_series
), d AS (
  SELECT e FROM e
  WHERE try_strptime(substr(e.timestamp, 1, 10), '%Y-%m-%d')::DATE
        BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
)
SELECT game_id FROM (SELECT e.event.game_id AS game_id FROM d
                     UNION SELECT e.result.game_id FROM d)
WHERE game_id IS NOT NULL"""

RESTRICT_TO_LISTED_GAMES_SQL = f"""
SELECT * FROM ({FLATTEN_EVENT_SERIES_SQL}) WHERE game_id % 2 = 0"""

APP_CATALOG_SQL = "SELECT DISTINCT app_key, app_name FROM revenue_url_lists"

SHARD_MANIFEST_SQL = """
WITH latest AS (
  SELECT * FROM revenue_url_lists
  QUALIFY row_number() OVER (PARTITION BY app_key, report_date ORDER BY fetched_at DESC) = 1
),
parts AS (
  SELECT app_key, app_name, report_date,
         unnest(urls) AS url, unnest(range(0, len(urls))) AS part
  FROM latest WHERE urls IS NOT NULL AND len(urls) > 0
)
SELECT app_key, app_name, replace(replace(app_name, '''', ''), '_', '--') AS clean_name,
       try_strptime(report_date, '%Y-%m-%d')::DATE AS report_date, CAST(part AS INTEGER) AS part,
       url,
       report_date || '_' || replace(replace(app_name, '''', ''), '_', '--') || '_part'
       || CAST(part AS VARCHAR) AS shard_name
FROM parts"""

SCAN_REVENUE_SHARDS_SQL = """
SELECT shard_name, advertising_id, revenue, shard_name AS table_id,
       try_strptime(split_part(shard_name, '_', 1), '%Y-%m-%d')::DATE AS dataset_date,
       CASE WHEN len(string_split(shard_name, '_')) >= 2
            THEN string_split(shard_name, '_')[2] END AS appkey
FROM user_ad_revenue"""

DEDUPE_DEVICE_EVENTS_SQL = "SELECT DISTINCT * FROM device_events"

VALIDATE_DEVICE_EVENTS_SQL = """
SELECT DISTINCT id,
       CASE WHEN created_at IS NULL THEN 'missing_created_at' ELSE 'created_after_load' END AS reason
FROM device_events WHERE created_at IS NULL OR created_at > loaded_at"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH ev AS (SELECT DISTINCT id, created_at, loaded_at FROM device_events)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created_at) > 86400000000) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0) AS max_delay_hours
FROM ev GROUP BY 1"""

_AD_LATEST = """
ad_latest AS (
  SELECT * FROM daily_ad_revenue
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)"""

AD_REVENUE_ORPHANS_SQL = f"""WITH {_AD_LATEST}
SELECT publisher_app_id, count(*) AS rows, CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue
FROM ad_latest r WHERE NOT EXISTS (SELECT 1 FROM publisher_apps p WHERE p.id = r.publisher_app_id)
GROUP BY 1"""

CURSOR_BOUNDS_SQL = """
SELECT 'device_events' AS table_name, min(loaded_at) AS min_cursor, max(loaded_at) AS max_cursor
FROM device_events
UNION ALL SELECT 'daily_ad_revenue', min(loaded_at), max(loaded_at) FROM daily_ad_revenue
UNION ALL SELECT 'reporting_metrics', min(loaded_at), max(loaded_at) FROM reporting_metrics"""

LOOKBACK_FROM_CLOCK_SQL = f"""WITH {_AD_LATEST}
SELECT * FROM ad_latest WHERE date BETWEEN DATE '2024-05-28' AND DATE '2024-05-31'"""


REVENUE_SHARD_GAPS_SQL = """
WITH newest AS (
  SELECT * FROM revenue_url_lists
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY app_key, report_date)
),
listed AS (
  SELECT DISTINCT report_date || '_' || replace(replace(app_name, '''', ''), '_', '--') || '_part' || part AS shard_name
  FROM (SELECT *, unnest(range(len(urls))) AS part FROM newest)
),
loaded AS (SELECT shard_name, count(*) AS rows, sum(revenue) AS revenue FROM user_ad_revenue GROUP BY 1)
SELECT shard_name, 'not_loaded' AS state, 0 AS rows, 0.0 AS revenue FROM listed ANTI JOIN loaded USING (shard_name)
UNION ALL
SELECT shard_name, 'not_listed', rows, revenue FROM loaded ANTI JOIN listed USING (shard_name)"""

MEDIATION_SETTLING_PROFILE_SQL = """
WITH d AS (
  SELECT try_strptime(date, '%Y-%m-%d')::DATE AS day, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched,
         sum(coalesce(list_sum(list_transform(data, lambda x: x.revenue)), 0)) AS revenue
  FROM mediation_report WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2
),
f AS (SELECT day, max_by(revenue, fetched) AS final FROM d GROUP BY 1)
SELECT CAST(fetched - day AS INTEGER) AS days_after, count(*) AS dates, sum(revenue) AS revenue,
       sum(final) AS final_revenue, CASE WHEN sum(final) <> 0 THEN sum(revenue) / sum(final) END AS settled_share
FROM d JOIN f USING (day) GROUP BY 1"""
