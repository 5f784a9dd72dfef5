WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
measured AS (
  SELECT *, greatest(wm_before - event_ms, 0) AS disorder FROM stamped
)
SELECT gateway, arrival_ms - (arrival_ms % 60000 + 60000) % 60000 AS minute_ms, count(*) AS n,
       count(*) FILTER (disorder > 0) AS n_out_of_order,
       count(*) FILTER (disorder > 500) AS n_behind,
       list(disorder ORDER BY disorder)[(50 * count(*) + 99) // 100] AS p50_ms,
       list(disorder ORDER BY disorder)[(99 * count(*) + 99) // 100] AS p99_ms
FROM measured
GROUP BY gateway, minute_ms
