WITH dated AS (
  SELECT *, max(arrival_ms) OVER () AS now_ms FROM deliveries WHERE event_ms IS NOT NULL
),
tiered AS (
  SELECT *, now_ms - ((now_ms % 86400000) + 86400000) % 86400000 AS today_ms,
         CASE WHEN event_ms >= today_ms - 7 * 86400000::BIGINT THEN 'hour'
              WHEN event_ms >= today_ms - 35 * 86400000::BIGINT THEN 'day'
              ELSE 'older' END AS tier,
         CASE tier WHEN 'hour' THEN 3600000 WHEN 'day' THEN 86400000 END AS size_ms,
         event_ms - ((event_ms % size_ms) + size_ms) % size_ms AS window_start_ms
  FROM dated
)
SELECT tier, route_key, window_start_ms, window_start_ms + size_ms AS window_end_ms, count(*) AS n,
       CAST(sum(duration_s) AS BIGINT) AS duration_sum, avg(duration_s) AS duration_avg,
       min(duration_s) AS duration_min, max(duration_s) AS duration_max
FROM tiered
GROUP BY ALL
