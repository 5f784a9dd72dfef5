WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 500 + 500) % 500 - steps_back * 500 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM (SELECT *, unnest(range(2)) AS steps_back FROM stamped)
  WHERE event_ms < window_end_ms
)
SELECT 'window' AS kind, zone_key, window_start_ms, window_end_ms, NULL::BIGINT AS seq,
       count(*) AS n, max(fare) AS fare_max
FROM placed
WHERE NOT is_late
GROUP BY zone_key, window_start_ms, window_end_ms
UNION ALL
SELECT 'late', zone_key, window_start_ms, window_end_ms, seq, 1, fare FROM placed WHERE is_late
