WITH timed AS (
  SELECT * FROM deliveries WHERE event_ms IS NOT NULL AND duration_s IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 21600000 + 21600000) % 21600000
           - steps_back * 21600000 AS window_start_ms,
         window_start_ms + 86400000 AS window_end_ms
  FROM (SELECT *, unnest(range(4)) AS steps_back FROM timed)
  WHERE event_ms < window_end_ms
)
SELECT city_id, window_start_ms, window_end_ms,
       count(*) AS n,
       list(duration_s ORDER BY duration_s)[(50 * count(*) + 99) // 100] AS p50_s,
       list(duration_s ORDER BY duration_s)[(90 * count(*) + 99) // 100] AS p90_s,
       list(duration_s ORDER BY duration_s)[(99 * count(*) + 99) // 100] AS p99_s
FROM placed
GROUP BY city_id, window_start_ms, window_end_ms
