"""SQL (DuckDB dialect) stating the expected results of the growth reports."""

WEEKLY_GROWTH_ACCOUNTING_SQL = """
WITH active AS (
  SELECT DISTINCT app_id, coalesce(advertising_id, developer_device_id) AS device,
         date_trunc('week', timezone('UTC', created_at))::DATE AS week
  FROM device_events
  WHERE event = 'open' AND timezone('UTC', created_at)::DATE <= DATE '2024-05-31'
    AND coalesce(advertising_id, developer_device_id) IS NOT NULL
),
grid AS (
  SELECT app_id, unnest(generate_series(min(week), DATE '2024-05-27', INTERVAL 7 DAY))::DATE AS week
  FROM active GROUP BY app_id
),
firsts AS (SELECT app_id, device, min(week) AS first_week FROM active GROUP BY ALL)
SELECT week_start, app_id, active_users, new_users, retained_users,
       active_users - new_users - retained_users AS returning_users, active_before - retained_users AS lost_users
FROM (SELECT g.week AS week_start, g.app_id,
  (SELECT count(*) FROM active a WHERE a.app_id = g.app_id AND a.week = g.week) AS active_users,
  (SELECT count(*) FROM firsts f WHERE f.app_id = g.app_id AND f.first_week = g.week) AS new_users,
  (SELECT count(*) FROM active a JOIN active b USING (app_id, device)
   WHERE a.app_id = g.app_id AND a.week = g.week AND b.week = g.week - 7) AS retained_users,
  (SELECT count(*) FROM active a WHERE a.app_id = g.app_id AND a.week = g.week - 7) AS active_before
  FROM grid g)"""

ONBOARDING_FUNNEL_SQL = """
WITH rows AS (
  SELECT *, coalesce(advertising_id, developer_device_id) AS player FROM device_events
  WHERE coalesce(advertising_id, developer_device_id) IS NOT NULL
),
dated AS (SELECT * FROM rows WHERE timezone('UTC', created_at)::DATE <= DATE '2024-05-31'),
s0 AS (SELECT app_id, player, date_trunc('week', timezone('UTC', min(acquired_at)))::DATE AS install_week
       FROM rows GROUP BY ALL),
s1 AS (SELECT app_id, player, min(created_at) AS t FROM dated WHERE event = 'open' GROUP BY ALL),
s2 AS (SELECT app_id, player, min(created_at) AS t FROM dated JOIN s1 USING (app_id, player)
       WHERE event = 'tutorial_complete' AND created_at >= s1.t GROUP BY ALL),
s3 AS (SELECT app_id, player, min(created_at) AS t FROM dated JOIN s2 USING (app_id, player)
       WHERE event = 'level_complete' AND created_at >= s2.t GROUP BY ALL),
s4 AS (SELECT app_id, player, min(created_at) AS t FROM dated JOIN s3 USING (app_id, player)
       WHERE event = 'purchase' AND purchase_state IN (0, 3) AND created_at >= s3.t GROUP BY ALL),
reached AS (
  SELECT s0.*, unnest([
    {'step': 0, 'event': 'install', 'there': true}, {'step': 1, 'event': 'open', 'there': s1.t IS NOT NULL},
    {'step': 2, 'event': 'tutorial_complete', 'there': s2.t IS NOT NULL},
    {'step': 3, 'event': 'level_complete', 'there': s3.t IS NOT NULL},
    {'step': 4, 'event': 'purchase', 'there': s4.t IS NOT NULL}]) AS r
  FROM s0 LEFT JOIN s1 USING (app_id, player) LEFT JOIN s2 USING (app_id, player)
          LEFT JOIN s3 USING (app_id, player) LEFT JOIN s4 USING (app_id, player)
)
SELECT install_week, app_id, r.step AS step, r.event AS event, count(*) FILTER (r.there) AS users,
       count(*) FILTER (r.there) / count(*) AS share
FROM reached GROUP BY ALL"""
