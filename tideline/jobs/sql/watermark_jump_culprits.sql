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
leaders AS (
  SELECT * FROM stamped WHERE coalesce(event_ms - 500 > wm_before, true)
)
SELECT leaders.seq, leaders.gateway, leaders.event_ms - leaders.arrival_ms AS ahead_ms,
       count(*) AS n_late, count(DISTINCT [placed.zone_key]) AS n_zones
FROM placed JOIN leaders ON placed.wm_before = leaders.event_ms - 500
WHERE is_late
GROUP BY 1, 2, 3
