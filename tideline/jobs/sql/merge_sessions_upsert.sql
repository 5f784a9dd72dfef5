WITH timed AS (
  SELECT *, arrival_ms >= 1711929600000 AS is_new,
         coalesce(event_ms - lag(event_ms) OVER own_load >= 1800000, true) AS opens_in_load
  FROM deliveries
  WHERE event_ms IS NOT NULL
  WINDOW own_load AS (PARTITION BY courier_id, arrival_ms >= 1711929600000 ORDER BY event_ms)
),
flagged AS (
  SELECT *, coalesce(event_ms - lag(event_ms) OVER by_time >= 1800000, true) AS opens
  FROM timed
  WINDOW by_time AS (PARTITION BY courier_id ORDER BY event_ms)
),
members AS (
  SELECT *, max(CASE WHEN opens THEN event_ms END) OVER by_time AS window_start_ms
  FROM flagged
  WINDOW by_time AS (PARTITION BY courier_id ORDER BY event_ms)
)
SELECT courier_id, window_start_ms, max(event_ms) + 1800000 AS window_end_ms,
       count(*) AS n,
       count(*) FILTER (is_new) AS n_new,
       avg(duration_s) AS duration_avg,
       count(*) FILTER (opens_in_load AND NOT is_new) AS n_absorbed
FROM members
GROUP BY courier_id, window_start_ms
