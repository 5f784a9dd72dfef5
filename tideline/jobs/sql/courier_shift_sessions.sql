WITH timed AS (
  SELECT * FROM deliveries WHERE event_ms IS NOT NULL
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
       sum(duration_s)::BIGINT AS duration_sum,
       avg(duration_s) AS duration_avg,
       max(duration_s) AS duration_max
FROM members
GROUP BY courier_id, window_start_ms
