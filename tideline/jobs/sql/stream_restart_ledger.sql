WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 1000 + 1000) % 1000 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM stamped
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(*) AS n,
       sum(fare) AS fare_sum,
       count(*) FILTER (NOT is_late) AS n_counted,
       count(*) FILTER (is_late) AS n_late,
       bool_or(NOT is_late)::BIGINT AS n_published
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
