WITH settings AS (
  SELECT unnest([50, 300, 1000, 2000, 10000, 60000])::BIGINT AS gap_ms
),
timed AS (
  SELECT zone_key, event_ms, unnest((SELECT list(gap_ms) FROM settings)) AS gap_ms
  FROM trips
  WHERE event_ms IS NOT NULL
),
flagged AS (
  SELECT *, coalesce(event_ms - lag(event_ms) OVER by_time >= gap_ms, true) AS opens
  FROM timed
  WINDOW by_time AS (PARTITION BY zone_key, gap_ms ORDER BY event_ms)
),
members AS (
  SELECT *, max(CASE WHEN opens THEN event_ms END) OVER by_time AS window_start_ms
  FROM flagged
  WINDOW by_time AS (PARTITION BY zone_key, gap_ms ORDER BY event_ms)
),
sessions AS (
  SELECT zone_key, gap_ms, window_start_ms, max(event_ms) + gap_ms AS window_end_ms,
         count(*) AS n
  FROM members
  GROUP BY zone_key, gap_ms, window_start_ms
)
SELECT gap_ms, count(n) AS n_sessions, count(*) FILTER (n = 1) AS n_single, max(n) AS largest_n,
       avg(window_end_ms - window_start_ms) AS mean_length_ms
FROM settings LEFT JOIN sessions USING (gap_ms)
GROUP BY gap_ms
