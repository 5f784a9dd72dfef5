WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 1000 + 1000) % 1000 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms
  FROM stamped
),
overdue AS (
  SELECT count(*) AS n,
         list(wm_before - window_end_ms ORDER BY wm_before - window_end_ms DESC)
           FILTER (window_end_ms <= wm_before) AS worst_first
  FROM placed
),
targets AS (
  SELECT *, n * target_permille // 1000 AS n_allowed,
         coalesce(worst_first[n_allowed + 1] + 1, 0) AS lateness_ms
  FROM (SELECT *, unnest([100, 50, 10, 5, 1]) AS target_permille FROM overdue)
)
SELECT target_permille, n_allowed, lateness_ms,
       coalesce(len([ms FOR ms IN worst_first IF ms >= lateness_ms]), 0) AS n_late
FROM targets
