WITH timed AS (
  SELECT * FROM deliveries WHERE event_ms IS NOT NULL AND duration_s IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 86400000 + 86400000) % 86400000 AS window_start_ms,
         window_start_ms + 86400000 AS window_end_ms
  FROM timed
)
SELECT route_key, window_start_ms, window_end_ms,
       count(*) AS n,
       list(duration_s ORDER BY duration_s)[(50 * count(*) + 99) // 100] AS p50_s,
       list(duration_s ORDER BY duration_s)[(99 * count(*) + 99) // 100] AS p99_s
FROM placed
GROUP BY route_key, window_start_ms, window_end_ms
