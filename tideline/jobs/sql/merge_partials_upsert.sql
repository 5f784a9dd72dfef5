WITH timed AS (
  SELECT * FROM deliveries WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms,
         window_start_ms + 3600000 AS window_end_ms
  FROM timed
)
SELECT route_key, window_start_ms, window_end_ms,
       count(*) AS n,
       sum(duration_s)::BIGINT AS duration_sum,
       avg(duration_s) AS duration_avg,
       min(duration_s) AS duration_min,
       max(duration_s) AS duration_max,
       CASE WHEN min(arrival_ms) >= 1711929600000 THEN 'inserted'
            WHEN max(arrival_ms) < 1711929600000 THEN 'unchanged'
            ELSE 'updated' END AS row_state
FROM placed
GROUP BY route_key, window_start_ms, window_end_ms
