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
),
windows AS (
  SELECT zone_key, window_start_ms, window_end_ms,
         count(*) AS n
  FROM placed
  WHERE NOT is_late
  GROUP BY zone_key, window_start_ms, window_end_ms
),
advances AS (
  SELECT seq, arrival_ms, event_ms - 500 AS wm_after
  FROM stamped
  WHERE coalesce(event_ms - 500 > wm_before, true)
)
SELECT windows.*, seq AS closing_seq, arrival_ms - window_end_ms AS wait_ms
FROM windows ASOF LEFT JOIN advances ON window_end_ms <= wm_after
