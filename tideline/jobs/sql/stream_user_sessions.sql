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
)
SELECT user_id, window_start_ms, max(event_ms) + 1800000 AS window_end_ms,
       count(*) AS n,
       sum(value) AS value_sum
FROM members
GROUP BY user_id, window_start_ms
