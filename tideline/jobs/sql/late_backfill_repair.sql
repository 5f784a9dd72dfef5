WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 60000 + 60000) % 60000 AS window_start_ms,
         window_start_ms + 60000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM stamped
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(*) FILTER (NOT is_late) AS n_published,
       avg(fare) FILTER (NOT is_late) AS avg_published,
       count(*) AS n_repaired,
       avg(fare) AS avg_repaired
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
HAVING bool_or(is_late)
