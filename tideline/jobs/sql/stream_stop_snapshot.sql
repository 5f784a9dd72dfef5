WITH timed AS (
  SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS event_ms
  FROM (SELECT *, epoch_us(ts) AS micros FROM events WHERE ts IS NOT NULL)
),
read_so_far AS (
  SELECT 1 AS run_no, * FROM timed WHERE event_ms < 1705341600000
  UNION ALL
  SELECT 2, * FROM timed
),
stops AS (
  SELECT run_no,
         max(event_ms) - 500 AS watermark_ms,
         lag(max(event_ms) - 500) OVER (ORDER BY run_no) AS earlier_ms
  FROM read_so_far
  GROUP BY run_no
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 43200000 + 43200000) % 43200000 - back_ms AS window_start_ms,
         window_start_ms + 86400000 AS window_end_ms
  FROM (SELECT *, unnest([0, 43200000]) AS back_ms FROM read_so_far)
)
SELECT run_no, user_id, window_start_ms, window_end_ms,
       CASE WHEN window_end_ms <= watermark_ms THEN 'closed' ELSE 'open' END AS status,
       count(*) AS n,
       avg(value) AS value_avg
FROM placed
JOIN stops USING (run_no)
WHERE coalesce(window_end_ms > earlier_ms, true)
GROUP BY ALL
