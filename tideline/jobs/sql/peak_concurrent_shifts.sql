WITH timed AS (
  SELECT * FROM deliveries WHERE event_ms IS NOT NULL
),
flagged AS (
  SELECT *, coalesce(event_ms - lag(event_ms) OVER by_time >= 1800000, true) AS opens
  FROM timed
  WINDOW by_time AS (PARTITION BY city_id, courier_id ORDER BY event_ms)
),
members AS (
  SELECT *, max(CASE WHEN opens THEN event_ms END) OVER by_time AS window_start_ms
  FROM flagged
  WINDOW by_time AS (PARTITION BY city_id, courier_id ORDER BY event_ms)
),
sessions AS (
  SELECT city_id, courier_id, window_start_ms, max(event_ms) + 1800000 AS window_end_ms
  FROM members
  GROUP BY city_id, courier_id, window_start_ms
),
by_day AS (
  SELECT *, unnest(range(window_start_ms - (window_start_ms % 86400000 + 86400000) % 86400000,
                         window_end_ms, 86400000)) AS day_ms
  FROM sessions
),
instants AS (
  SELECT DISTINCT city_id, day_ms, greatest(window_start_ms, day_ms) AS at_ms FROM by_day
),
levels AS (
  SELECT i.city_id, i.day_ms, at_ms, count(*) AS n_sessions,
         count(*) FILTER (window_start_ms <= at_ms AND at_ms < window_end_ms) AS n_at_once
  FROM instants i JOIN by_day s ON i.city_id IS NOT DISTINCT FROM s.city_id AND i.day_ms = s.day_ms
  GROUP BY i.city_id, i.day_ms, at_ms
)
SELECT city_id, day_ms, n_sessions, max(n_at_once) AS peak,
       first(at_ms ORDER BY n_at_once DESC, at_ms) AS peak_at_ms
FROM levels
GROUP BY city_id, day_ms, n_sessions
