WITH placed AS (
  SELECT *,
         event_ms - (event_ms % 604800000 + 604800000) % 604800000 AS window_start_ms,
         window_start_ms + 604800000 AS window_end_ms,
         coalesce(window_end_ms <= max(event_ms) OVER earlier - 500, false) AS is_late
  FROM deliveries
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
weeks AS (
  SELECT route_key, window_start_ms, window_end_ms,
         count(duration_s) FILTER (NOT is_late) AS n_durations,
         count(*) FILTER (is_late) AS n_late,
         list(duration_s ORDER BY duration_s NULLS LAST) FILTER (NOT is_late) AS durations
  FROM placed
  GROUP BY route_key, window_start_ms, window_end_ms
)
SELECT * EXCLUDE (durations),
       durations[(50 * n_durations + 99) // 100] AS p50_s,
       durations[(99 * n_durations + 99) // 100] AS p99_s
FROM weeks
