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
         event_ms - (event_ms % 500 + 500) % 500 - steps_back * 500 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM (SELECT *, unnest(range(2)) AS steps_back FROM stamped)
  WHERE event_ms < window_end_ms
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(*) FILTER (NOT is_late) AS n,
       count(*) FILTER (is_late) AS n_late,
       sum(fare) FILTER (NOT is_late) AS fare_sum,
       CASE WHEN bool_and(is_late) THEN NULL
            WHEN window_end_ms <= (SELECT max(watermark_ms) FROM feed_marks) THEN 'watermark'
            ELSE 'flush' END AS closed_by
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
