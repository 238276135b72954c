"""SQL (DuckDB dialect) stating the expected result stating what the cohort reports return.

Each constant reads the source tables registered as views under their own
names; the test suite compares the Spark plans with these results. Days are
UTC days: ``timezone('UTC', ts)`` turns a zoned timestamp into UTC wall time.
"""

_EVENTS_ONE_PER_ID = """
ev AS (
  SELECT DISTINCT id,
         CAST(timezone('UTC', created_at) AS DATE) AS created_date,
         CAST(timezone('UTC', acquired_at) AS DATE) AS install_date,
         event, event_type, purchase_state, revenue, advertising_id, developer_device_id,
         source_campaign_id, site_id, app_id, country
  FROM device_events
)"""

_CELLS = """
grouped AS (
  SELECT created_date, install_date,
         CAST(date_diff('day', install_date, created_date) AS INTEGER) AS days_since_install,
         source_campaign_id, site_id, app_id, country,
         count(CASE WHEN event = 'open' THEN 1 END) AS sessions,
         count(DISTINCT CASE WHEN event = 'open'
                             THEN coalesce(advertising_id, developer_device_id) END) AS dau,
         CAST(sum(CASE WHEN event_type = 'purchase' AND purchase_state IN (0, 3)
                       THEN revenue ELSE 0 END) AS BIGINT) AS iap_revenue
  FROM ev
  WHERE created_date BETWEEN DATE '2019-08-01' AND DATE '2024-06-01'
  GROUP BY ALL
),
cells AS (
  SELECT created_date, install_date, days_since_install, source_campaign_id, site_id, app_id,
         country, sessions, dau,
         CAST(sum(sessions) OVER (PARTITION BY created_date, app_id, coalesce(country, 'un'))
              AS BIGINT) AS app_country_sessions,
         iap_revenue
  FROM grouped
)"""

_AD_BY_APP = """
ad_latest AS (
  SELECT * FROM daily_ad_revenue
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
),
ad AS (
  SELECT r.date, p.app_id, r.country, CAST(sum(coalesce(r.revenue, 0)) AS BIGINT) AS revenue
  FROM ad_latest r JOIN publisher_apps p ON p.id = r.publisher_app_id
  WHERE r.date BETWEEN DATE '2019-08-01' AND DATE '2024-05-31'
  GROUP BY ALL
)"""

DAILY_ACTIVITY_CELLS_SQL = f"WITH {_EVENTS_ONE_PER_ID}, {_CELLS}\nSELECT * FROM cells"

DAILY_AD_REVENUE_BY_APP_SQL = f"WITH {_AD_BY_APP}\nSELECT * FROM ad"


def _cohort_sql(match_col: str) -> str:
    return f"""WITH {_EVENTS_ONE_PER_ID}, {_CELLS}, {_AD_BY_APP}
SELECT c.install_date, c.days_since_install, c.site_id, c.source_campaign_id, c.app_id, c.country,
       a.revenue * c.sessions / nullif(c.app_country_sessions, 0) / 100.0 AS publisher_ad_revenue,
       c.iap_revenue / 100.0 AS iap_revenue,
       c.dau AS daily_active_users
FROM cells c
JOIN ad a ON c.{match_col} = a.date AND c.app_id = a.app_id AND c.country = a.country"""


COHORT_METRICS_SQL = _cohort_sql("install_date")

COHORT_METRICS_ACTIVITY_MODE_SQL = _cohort_sql("created_date")

_HORIZON_SUMS = ",\n".join(
    f"  sum(CASE WHEN days_since_install < {n} THEN coalesce(iap_revenue, 0) "
    f"+ coalesce(publisher_ad_revenue, 0) END) AS cohort_revenue_d{n}"
    for n in (1, 2, 3, 4, 5, 6, 7, 14, 30))

COHORT_REVENUE_HORIZONS_SQL = f"""WITH m AS ({COHORT_METRICS_SQL})
SELECT m.country, m.site_id, c.name AS campaign_name, m.install_date AS date,
{_HORIZON_SUMS},
  sum(coalesce(iap_revenue, 0) + coalesce(publisher_ad_revenue, 0)) AS cohort_revenue_total
FROM m LEFT JOIN campaigns c ON c.id = m.source_campaign_id
GROUP BY ALL"""

DISTINCT_INSTALLS_SQL = """
SELECT DISTINCT advertising_id, acquired_at FROM device_events WHERE event = 'open'"""

DEVICE_AD_REVENUE_SQL = """
SELECT advertising_id, sum(revenue) AS revenue FROM user_ad_revenue GROUP BY advertising_id"""

REVENUE_PER_INSTALL_SQL = """
WITH inst AS (SELECT DISTINCT advertising_id, acquired_at FROM device_events WHERE event = 'open'),
dev AS (SELECT advertising_id, sum(revenue) AS revenue FROM user_ad_revenue
        WHERE advertising_id IS NOT NULL GROUP BY advertising_id)
SELECT i.acquired_at, sum(d.revenue) AS revenue,
       count(DISTINCT i.advertising_id) AS installs,
       sum(d.revenue) / nullif(count(DISTINCT i.advertising_id), 0) AS revenue_per_install
FROM inst i LEFT JOIN dev d ON d.advertising_id = i.advertising_id
GROUP BY i.acquired_at"""

TOP_DEVICES_BY_AD_REVENUE_SQL = """
WITH dev AS (SELECT advertising_id, sum(revenue) AS revenue FROM user_ad_revenue
             WHERE advertising_id IS NOT NULL GROUP BY advertising_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, advertising_id) AS INTEGER) AS rank,
       advertising_id, revenue
FROM dev
ORDER BY revenue DESC, advertising_id
LIMIT 100"""
