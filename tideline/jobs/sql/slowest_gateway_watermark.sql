WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL
),
progress AS (
  SELECT seq, max(CASE WHEN gateway = watched THEN event_ms END) OVER earlier AS progress_ms
  FROM (SELECT *, unnest((SELECT list(DISTINCT gateway) FROM timed)) AS watched FROM timed)
  WINDOW earlier AS (PARTITION BY watched ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
slowest AS (
  SELECT seq, CASE WHEN count(progress_ms) = count(*) THEN min(progress_ms) - 500 END AS wm_before
  FROM progress
  GROUP BY seq
),
stamped AS (
  SELECT * FROM timed JOIN slowest USING (seq)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 1000 + 1000) % 1000 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM stamped
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(*) FILTER (NOT is_late) AS n,
       count(*) FILTER (is_late) AS n_late,
       sum(fare) FILTER (NOT is_late) AS fare_sum
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
