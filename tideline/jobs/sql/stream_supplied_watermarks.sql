WITH marks AS (
  SELECT seq, max(watermark_ms) OVER (ORDER BY seq) AS wm_before FROM feed_marks
),
stamped AS (
  SELECT trips.*, wm_before
  FROM trips ASOF LEFT JOIN marks ON trips.seq > marks.seq
  WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 1000 + 1000) % 1000 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM stamped
)
SELECT 'window' AS kind, zone_key, window_start_ms, window_end_ms, NULL::BIGINT AS seq,
       count(*) AS n, sum(fare) AS fare_sum
FROM placed
WHERE NOT is_late
GROUP BY zone_key, window_start_ms, window_end_ms
UNION ALL
SELECT 'late', zone_key, window_start_ms, window_end_ms, seq, 1, fare FROM placed WHERE is_late
