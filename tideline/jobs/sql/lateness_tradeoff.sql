WITH settings AS (
  SELECT unnest([0, 250, 500, 1000, 2000, 4000, 60000])::BIGINT AS lateness_ms
),
stamped AS (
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
judged AS (
  SELECT *, coalesce(window_end_ms <= wm_before - lateness_ms, false) AS is_late
  FROM (SELECT *, unnest((SELECT list(lateness_ms) FROM settings)) AS lateness_ms FROM placed)
)
SELECT lateness_ms,
       count(DISTINCT (zone_key, window_start_ms)) FILTER (NOT is_late) AS n_windows,
       count(*) FILTER (NOT is_late) AS n_counted,
       count(*) FILTER (is_late) AS n_late,
       coalesce(sum(fare) FILTER (is_late), 0) AS late_fare_sum
FROM settings LEFT JOIN judged USING (lateness_ms)
GROUP BY lateness_ms
