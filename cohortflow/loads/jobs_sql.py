"""SQL (DuckDB dialect) stating the expected result stating what the load jobs leave behind."""

_REPORT_KEY = "date, app_id, campaign_id, country, site_id"

SYNC_DAILY_AD_REVENUE_BY_CURSOR_SQL = """
SELECT * FROM daily_ad_revenue WHERE loaded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1"""

SYNC_REPORTING_METRICS_BY_CURSOR_SQL = f"""
SELECT * FROM reporting_metrics WHERE loaded_at IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY {_REPORT_KEY})"""

SLICED_CURSOR_SYNC_SQL = "SELECT DISTINCT * FROM device_events WHERE loaded_at IS NOT NULL"

REPLICATE_TABLES_SQL = f"""
SELECT 'device_events' AS table_name, 'cursor' AS method,
       (SELECT count(*) FROM device_events WHERE loaded_at IS NOT NULL) AS rows_extracted,
       (SELECT count(*) FROM device_events WHERE loaded_at IS NOT NULL) AS target_rows
UNION ALL
SELECT 'daily_ad_revenue', 'cursor',
       (SELECT count(*) FROM daily_ad_revenue WHERE loaded_at IS NOT NULL),
       (SELECT count(DISTINCT id) FROM daily_ad_revenue WHERE loaded_at IS NOT NULL)
UNION ALL
SELECT 'reporting_metrics', 'cursor',
       (SELECT count(*) FROM reporting_metrics WHERE loaded_at IS NOT NULL),
       (SELECT count(*) FROM ({SYNC_REPORTING_METRICS_BY_CURSOR_SQL}))"""

LOAD_ROW_COUNTS_SQL = f"""
SELECT 'daily_ad_revenue' AS table_name,
       (SELECT count(*) FROM daily_ad_revenue WHERE loaded_at IS NOT NULL) AS rows_read,
       (SELECT count(DISTINCT id) FROM daily_ad_revenue WHERE loaded_at IS NOT NULL) AS rows_written
UNION ALL
SELECT 'reporting_metrics',
       (SELECT count(*) FROM reporting_metrics WHERE loaded_at IS NOT NULL),
       (SELECT count(*) FROM ({SYNC_REPORTING_METRICS_BY_CURSOR_SQL}))"""

_ALL_TABLES = ("apps", "publisher_apps", "ad_networks", "campaigns", "device_events",
               "daily_ad_revenue", "reporting_metrics", "network_report", "user_ad_revenue",
               "mediation_report", "metric_series", "revenue_url_lists")

COPY_TABLES_IN_FULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in _ALL_TABLES)

ARCHIVE_EXTRACTS_NDJSON_SQL = """
SELECT 'device_events' AS table_name, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
       count(*) AS rows
FROM device_events GROUP BY 2"""

LOAD_USER_REVENUE_SHARDS_SQL = """
SELECT *, shard_name AS table_id,
       try_strptime(split_part(shard_name, '_', 1), '%Y-%m-%d')::DATE AS dataset_date,
       split_part(shard_name, '_', 2) AS appkey
FROM user_ad_revenue"""

RESTATE_METRIC_SERIES_SQL = """
WITH ev AS (
  SELECT fetched_at, metric, since_days_ago, unnest(result) AS e FROM metric_series
  WHERE metric IN ('new_users', 'session_unique', 'retention_retro')
),
flat AS (
  SELECT CASE metric WHEN 'new_users' THEN 'new_users_data'
                     WHEN 'session_unique' THEN 'session_data'
                     ELSE 'retention_retro_data' END AS target,
         CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
         try_strptime(substr(e.timestamp, 1, 10), '%Y-%m-%d')::DATE AS date,
         e.timestamp AS timestamp,
         CASE WHEN metric = 'retention_retro' THEN e.result.country_code
              ELSE e.event.country_code END AS country_code,
         CASE WHEN metric = 'retention_retro' THEN e.result.game_id
              ELSE e.event.game_id END AS game_id,
         CASE WHEN metric = 'retention_retro' THEN since_days_ago END AS since_days_ago,
         CASE WHEN metric = 'retention_retro' THEN e.result.value
              ELSE CAST(e.event.value AS DOUBLE) END AS value
  FROM ev
)
SELECT target, date, timestamp, country_code, game_id, since_days_ago, value FROM flat
QUALIFY fetch_day = max(fetch_day) OVER (PARTITION BY target, since_days_ago, date)"""

_FIRST_SLICE = """
WITH b AS (
  SELECT max(loaded_at) AS bound FROM (
    SELECT loaded_at FROM {table} WHERE loaded_at IS NOT NULL ORDER BY loaded_at LIMIT 10000)
)
SELECT t.* FROM {table} t, b WHERE t.loaded_at <= b.bound"""

FIRST_INCREMENT_SQL = _FIRST_SLICE.format(table="device_events")

FIRST_LOAD_CREATES_TARGET_SQL = _FIRST_SLICE.format(table="daily_ad_revenue")

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT date, country, applicationId AS applicationid, applicationName AS applicationname,
       campaignName AS campaignname, os, deviceType AS devicetype, spend, completions,
       impressions, clicks, installs
FROM network_report"""

ALIGN_TO_TARGET_SCHEMA_SQL = """
SELECT try_strptime(date, '%Y-%m-%d')::DATE AS date, country, applicationId, campaignName,
       spend, installs
FROM network_report"""


def _load_days(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_extracted,
       count(*) FILTER (load_date = since) AS keys_inserted, count(*) FILTER (load_date > since) AS keys_updated,
       CAST(sum(count(*) FILTER (load_date = since)) OVER (ORDER BY load_date) AS BIGINT) AS target_keys
FROM (SELECT load_date, n, min(load_date) OVER (PARTITION BY {keys}) AS since
      FROM (SELECT {keys}, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS n
            FROM {table} WHERE loaded_at IS NOT NULL GROUP BY ALL))
GROUP BY load_date"""


DAILY_LOAD_REPORT_SQL = " UNION ALL ".join(f"({_load_days(table, keys)})" for table, keys in (
    ("device_events", "id"), ("daily_ad_revenue", "id"),
    ("reporting_metrics", "date, app_id, campaign_id, country, site_id")))

AD_REVENUE_HISTORY_SQL = """
WITH feed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS n
  FROM (SELECT DISTINCT id, date, publisher_app_id, country, revenue, loaded_at FROM daily_ad_revenue)
),
versions AS (
  SELECT f.* FROM feed f LEFT JOIN feed p ON p.id = f.id AND p.n = f.n - 1
  WHERE p.id IS NULL OR f.date IS DISTINCT FROM p.date OR f.publisher_app_id IS DISTINCT FROM p.publisher_app_id
     OR f.country IS DISTINCT FROM p.country OR f.revenue IS DISTINCT FROM p.revenue
)
SELECT id, date, publisher_app_id, country, revenue, loaded_at AS valid_from,
       (SELECT min(loaded_at) FROM versions w WHERE w.id = v.id AND w.loaded_at > v.loaded_at) AS valid_to
FROM versions v"""
