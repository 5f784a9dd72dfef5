WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, event_ms, wm_before,
       max(event_ms) OVER (ORDER BY seq) - 500 AS wm_after,
       coalesce(event_ms - 500 > wm_before, true) AS advanced
FROM stamped
