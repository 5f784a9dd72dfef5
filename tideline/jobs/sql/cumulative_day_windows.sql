WITH placed AS (
  SELECT *,
         event_ms - (event_ms % 86400000 + 86400000) % 86400000 AS window_start_ms,
         window_start_ms + n_hours * 3600000 AS window_end_ms
  FROM (SELECT *, unnest(range(1, 25)) AS n_hours FROM deliveries)
  WHERE event_ms < window_end_ms
)
SELECT city_id, route_key, window_start_ms, window_end_ms,
       count(*) AS n,
       sum(duration_s)::BIGINT AS duration_sum
FROM placed
GROUP BY city_id, route_key, window_start_ms, window_end_ms
