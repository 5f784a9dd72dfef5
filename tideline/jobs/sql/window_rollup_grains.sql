WITH timed AS (
  SELECT route_key, duration_s, event_ms, unnest([3600000, 86400000, 604800000])::BIGINT AS size_ms
  FROM deliveries
  WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % size_ms + size_ms) % size_ms AS window_start_ms,
         window_start_ms + size_ms AS window_end_ms
  FROM timed
)
SELECT CASE WHEN grouping(route_key) = 0 THEN 'route' ELSE 'all' END AS scope,
       size_ms, route_key, window_start_ms, window_end_ms,
       count(*) AS n,
       sum(duration_s)::BIGINT AS duration_sum,
       avg(duration_s) AS duration_avg,
       min(duration_s) AS duration_min,
       max(duration_s) AS duration_max
FROM placed
GROUP BY size_ms, window_start_ms, window_end_ms, ROLLUP (route_key)
