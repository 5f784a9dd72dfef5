WITH timed AS (
  SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS event_ms
  FROM (SELECT *, epoch_us(ts) AS micros FROM events WHERE ts IS NOT NULL)
),
flagged AS (
  SELECT *, coalesce(event_ms - lag(event_ms) OVER by_time >= 1800000, true) AS opens
  FROM timed
  WINDOW by_time AS (PARTITION BY user_id ORDER BY event_ms)
),
members AS (
  SELECT *, max(CASE WHEN opens THEN event_ms END) OVER by_time AS window_start_ms
  FROM flagged
  WINDOW by_time AS (PARTITION BY user_id ORDER BY event_ms)
),
sessions AS (
  SELECT window_start_ms, count(*) AS n, max(event_ms) + 1800000 - window_start_ms AS length_ms
  FROM members
  GROUP BY user_id, window_start_ms
)
SELECT window_start_ms - (window_start_ms % 86400000 + 86400000) % 86400000 AS day_ms,
       count(*) AS n_sessions, sum(n)::BIGINT AS n_events,
       list(length_ms ORDER BY length_ms)[(50 * count(*) + 99) // 100] AS p50_ms,
       list(length_ms ORDER BY length_ms)[(99 * count(*) + 99) // 100] AS p99_ms
FROM sessions
GROUP BY day_ms
