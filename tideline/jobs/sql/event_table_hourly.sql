WITH timed AS (
  SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS event_ms
  FROM (SELECT *, epoch_us(ts) AS micros FROM events WHERE ts IS NOT NULL)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms,
         window_start_ms + 3600000 AS window_end_ms
  FROM timed
)
SELECT event_type, window_start_ms, window_end_ms,
       count(*) AS n,
       sum(value) AS value_sum,
       avg(value) AS value_avg,
       min(value) AS value_min,
       max(value) AS value_max
FROM placed
GROUP BY event_type, window_start_ms, window_end_ms
