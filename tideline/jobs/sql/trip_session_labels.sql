WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL
),
flagged AS (
  SELECT *, coalesce(event_ms - lag(event_ms) OVER by_time >= 2000, true) AS opens
  FROM timed
  WINDOW by_time AS (PARTITION BY zone_key ORDER BY event_ms)
),
members AS (
  SELECT *, max(CASE WHEN opens THEN event_ms END) OVER by_time AS window_start_ms
  FROM flagged
  WINDOW by_time AS (PARTITION BY zone_key ORDER BY event_ms)
)
SELECT seq, zone_key, window_start_ms,
       max(event_ms) OVER own + 2000 AS window_end_ms,
       dense_rank() OVER (PARTITION BY zone_key ORDER BY window_start_ms) AS session_no,
       count(*) OVER own AS session_n
FROM members
WINDOW own AS (PARTITION BY zone_key, window_start_ms)
