"""SQL (DuckDB dialect) stating the expected result for the engagement reports."""

_USERS = """
ev AS (
  SELECT *, coalesce(advertising_id, developer_device_id) AS user_device,
         CAST(timezone('UTC', created_at) AS DATE) AS day
  FROM device_events
  WHERE coalesce(advertising_id, developer_device_id) IS NOT NULL
),
first_country AS (
  SELECT app_id, user_device, country FROM ev WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id, user_device
                             ORDER BY created_at, country NULLS LAST) = 1
),
users AS (
  SELECT u.app_id, u.user_device, u.install_date, f.country
  FROM (SELECT app_id, user_device, CAST(timezone('UTC', min(acquired_at)) AS DATE) AS install_date
        FROM ev GROUP BY app_id, user_device) u
  LEFT JOIN first_country f ON f.app_id = u.app_id AND f.user_device = u.user_device
),
opens AS (
  SELECT DISTINCT app_id, user_device, day FROM ev WHERE event = 'open' AND created_at IS NOT NULL
),
cohorts AS (
  SELECT install_date, app_id, count(*) AS cohort_users FROM users GROUP BY ALL
),
grid AS (
  SELECT c.install_date, c.app_id, CAST(a.age AS INTEGER) AS age, c.cohort_users
  FROM cohorts c, range(0, 31) a(age)
  WHERE c.install_date + CAST(a.age AS INTEGER) <= DATE '2024-05-31'
)"""

RETENTION_MATRIX_SQL = f"""WITH {_USERS},
active AS (
  SELECT u.install_date, u.app_id, CAST(date_diff('day', u.install_date, o.day) AS INTEGER) AS age,
         count(*) AS active_users
  FROM opens o JOIN users u ON u.app_id = o.app_id AND u.user_device = o.user_device
  GROUP BY ALL
)
SELECT g.install_date, g.app_id, g.age, g.cohort_users,
       coalesce(a.active_users, 0) AS active_users,
       coalesce(a.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN active a
  ON a.install_date = g.install_date AND a.app_id = g.app_id AND a.age = g.age"""

COHORT_IAP_REVENUE_PER_INSTALL_SQL = f"""WITH {_USERS},
purchases AS (
  SELECT DISTINCT id, app_id, user_device, revenue, day FROM ev
  WHERE event_type = 'purchase' AND purchase_state IN (0, 3)
    AND revenue IS NOT NULL AND created_at IS NOT NULL
),
rev AS (
  SELECT g.install_date, g.app_id, g.age, sum(p.revenue) AS revenue
  FROM grid g
  JOIN users u ON u.install_date = g.install_date AND u.app_id = g.app_id
  JOIN purchases p ON p.app_id = u.app_id AND p.user_device = u.user_device
                  AND p.day <= g.install_date + g.age
  GROUP BY ALL
)
SELECT g.install_date, g.app_id, g.age, g.cohort_users,
       CAST(coalesce(r.revenue, 0) AS BIGINT) AS revenue,
       coalesce(r.revenue, 0) / 100.0 / g.cohort_users AS revenue_per_install
FROM grid g LEFT JOIN rev r
  ON r.install_date = g.install_date AND r.app_id = g.app_id AND r.age = g.age"""

PAYER_CONVERSION_D7_SQL = f"""WITH {_USERS},
payer AS (
  SELECT DISTINCT u.app_id, u.user_device
  FROM users u JOIN ev e ON e.app_id = u.app_id AND e.user_device = u.user_device
  WHERE e.event_type = 'purchase' AND e.purchase_state IN (0, 3)
    AND e.created_at IS NOT NULL AND e.day < u.install_date + 7
)
SELECT u.install_date, u.app_id, count(*) AS cohort_users, count(p.user_device) AS payers,
       count(p.user_device) / count(*) AS conversion
FROM users u LEFT JOIN payer p ON p.app_id = u.app_id AND p.user_device = u.user_device
GROUP BY ALL"""

DAY_N_RETENTION_SQL = f"""WITH {_USERS},
by_country AS (SELECT install_date, country, count(*) AS cohort_users FROM users GROUP BY ALL),
cn AS (
  SELECT c.install_date, c.country, n.day_n, c.install_date + n.day_n AS date, c.cohort_users
  FROM by_country c, (VALUES (1), (7)) n(day_n)
  WHERE c.install_date + n.day_n <= DATE '2024-05-31'
),
ret AS (
  SELECT u.install_date, u.country, date_diff('day', u.install_date, o.day) AS day_n,
         count(*) AS returning_users
  FROM opens o JOIN users u ON u.app_id = o.app_id AND u.user_device = o.user_device
  WHERE date_diff('day', u.install_date, o.day) IN (1, 7)
  GROUP BY ALL
)
SELECT cn.date, cn.country, CAST(cn.day_n AS INTEGER) AS day_n, cn.cohort_users,
       coalesce(r.returning_users, 0) AS returning_users,
       coalesce(r.returning_users, 0) / cn.cohort_users AS retention
FROM cn LEFT JOIN ret r
  ON r.install_date = cn.install_date AND r.country IS NOT DISTINCT FROM cn.country
 AND r.day_n = cn.day_n"""

NEW_USERS_DAILY_SQL = f"""WITH {_USERS}
SELECT install_date, country, app_id, count(*) AS new_users FROM users GROUP BY ALL"""

UNIQUE_SESSIONS_DAILY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, country, app_id,
       count(DISTINCT id) AS sessions
FROM device_events WHERE event = 'open' AND created_at IS NOT NULL
GROUP BY ALL"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, app_id,
       count(DISTINCT coalesce(advertising_id, developer_device_id)) AS dau
FROM device_events WHERE event = 'open' AND created_at IS NOT NULL
GROUP BY ALL"""

IAP_REVENUE_BY_PRODUCT_SQL = """
WITH p AS (SELECT DISTINCT * FROM device_events
           WHERE event_type = 'purchase' AND purchase_state IN (0, 3))
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, app_id, product_id,
       count(*) AS purchases, CAST(sum(revenue) AS BIGINT) AS revenue,
       count(DISTINCT coalesce(advertising_id, developer_device_id)) AS payers
FROM p GROUP BY ALL"""

ARPDAU_DAILY_SQL = """
WITH ev AS (
  SELECT DISTINCT id, CAST(timezone('UTC', created_at) AS DATE) AS date, event, event_type,
         purchase_state, revenue, coalesce(advertising_id, developer_device_id) AS user_device,
         app_id, country
  FROM device_events WHERE country IS NOT NULL
),
g AS (
  SELECT date, app_id, country,
         count(DISTINCT CASE WHEN event = 'open' THEN user_device END) AS dau,
         sum(CASE WHEN event_type = 'purchase' AND purchase_state IN (0, 3) THEN revenue END) AS iap
  FROM ev GROUP BY ALL
  HAVING count(DISTINCT CASE WHEN event = 'open' THEN user_device END) > 0
),
ad_latest AS (
  SELECT * FROM daily_ad_revenue
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
),
ad AS (
  SELECT r.date, p.app_id, r.country, sum(coalesce(r.revenue, 0)) AS revenue
  FROM ad_latest r JOIN publisher_apps p ON p.id = r.publisher_app_id
  WHERE r.date BETWEEN DATE '2019-08-01' AND DATE '2024-05-31'
  GROUP BY ALL
)
SELECT g.date, g.app_id, g.country, g.dau,
       CAST(coalesce(g.iap, 0) + coalesce(a.revenue, 0) AS DOUBLE) / 100.0 AS revenue,
       CAST(coalesce(g.iap, 0) + coalesce(a.revenue, 0) AS DOUBLE) / 100.0 / g.dau AS arpdau
FROM g LEFT JOIN ad a ON a.date = g.date AND a.app_id = g.app_id AND a.country = g.country"""

DIMENSION_VALUES_SQL = """
SELECT DISTINCT country AS value FROM device_events
WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'"""
