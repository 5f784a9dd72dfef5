WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 1000 + 1000) % 1000 - steps_back * 1000 AS window_start_ms,
         window_start_ms + 300 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM (SELECT *, unnest(range(1)) AS steps_back FROM stamped)
  WHERE event_ms < window_end_ms
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(*) FILTER (NOT is_late) AS n,
       count(*) FILTER (is_late) AS n_late,
       sum(fare) FILTER (NOT is_late) AS fare_sum
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
