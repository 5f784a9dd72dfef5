WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL
),
standings AS (
  SELECT seq,
         max(arrival_ms) OVER so_far AS clock_ms,
         max(CASE WHEN gateway = watched THEN arrival_ms END) OVER so_far AS heard_ms,
         max(CASE WHEN gateway = watched THEN event_ms END) OVER so_far - 500 AS mark_ms
  FROM timed, (SELECT DISTINCT gateway AS watched FROM timed)
  WINDOW so_far AS (PARTITION BY watched ORDER BY seq)
),
marks AS (
  SELECT seq,
         max(min(mark_ms)) OVER (ORDER BY seq) AS wm_after,
         max(min(mark_ms)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS wm_before
  FROM standings
  WHERE clock_ms - heard_ms < 5000
  GROUP BY seq
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 1000 + 1000) % 1000 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM timed
  JOIN marks USING (seq)
),
tallies AS (
  SELECT zone_key, window_start_ms, window_end_ms,
         count(*) FILTER (NOT is_late) AS n,
         count(*) FILTER (is_late) AS n_late,
         sum(fare) FILTER (NOT is_late) AS fare_sum
  FROM placed
  GROUP BY zone_key, window_start_ms, window_end_ms
)
SELECT tallies.*, closing_seq
FROM tallies
ASOF LEFT JOIN (SELECT wm_after, min(seq) AS closing_seq FROM marks GROUP BY wm_after)
  ON window_end_ms <= wm_after
