WITH timed AS (
  SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS event_ms
  FROM (SELECT *, epoch_us(ts) AS micros FROM events WHERE ts IS NOT NULL)
),
hours AS (
  SELECT event_type, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS event_ms, count(*) AS n
  FROM timed
  GROUP BY 1, 2
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 86400000 + 86400000) % 86400000 AS window_start_ms,
         window_start_ms + 86400000 AS window_end_ms
  FROM hours
)
SELECT event_type, window_start_ms, window_end_ms,
       count(*) AS n_hours,
       sum(n)::BIGINT AS n,
       max(n) AS peak_n,
       first(event_ms ORDER BY n DESC, event_ms) AS peak_hour_ms
FROM placed
GROUP BY event_type, window_start_ms, window_end_ms
