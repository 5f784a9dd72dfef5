WITH timed AS (
  SELECT * FROM deliveries WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 3600000 + 3600000) % 3600000
           - steps_back * 3600000 AS window_start_ms,
         window_start_ms + 604800000 AS window_end_ms
  FROM (SELECT *, unnest(range(168)) AS steps_back FROM timed)
  WHERE event_ms < window_end_ms
)
SELECT route_key, window_start_ms, window_end_ms,
       count(*) AS n,
       avg(duration_s) AS duration_avg,
       min(duration_s) AS duration_min,
       max(duration_s) AS duration_max
FROM placed
GROUP BY route_key, window_start_ms, window_end_ms
