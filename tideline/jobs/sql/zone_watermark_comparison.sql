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
own AS (
  SELECT *, max(event_ms) OVER earlier_in_zone - 500 AS own_wm_before
  FROM placed
  WINDOW earlier_in_zone AS (PARTITION BY zone_key ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT zone_key, count(*) AS n, count(*) FILTER (is_late) AS n_late_shared,
       count(*) FILTER (window_end_ms <= own_wm_before) AS n_late_own
FROM own
GROUP BY zone_key
