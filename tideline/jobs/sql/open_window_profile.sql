WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 500 + 500) % 500 - steps_back * 500 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms,
         coalesce(window_end_ms <= wm_before, false) AS is_late
  FROM (SELECT *, unnest(range(2)) AS steps_back FROM stamped)
  WHERE event_ms < window_end_ms
),
pairs AS (
  SELECT window_end_ms, min(seq) AS opening_seq
  FROM placed
  WHERE NOT is_late
  GROUP BY zone_key, window_end_ms
),
opened AS (
  SELECT DISTINCT opening_seq, count(*) OVER (ORDER BY opening_seq) AS n_opened FROM pairs
),
closed AS (
  SELECT DISTINCT window_end_ms, count(*) OVER (ORDER BY window_end_ms) AS n_closed FROM pairs
),
levels AS (
  SELECT seq, arrival_ms, n_opened - coalesce(n_closed, 0) AS n_open
  FROM (SELECT *, greatest(wm_before, event_ms - 500) AS wm_after FROM stamped)
  ASOF JOIN opened ON seq >= opening_seq
  ASOF LEFT JOIN closed ON wm_after >= window_end_ms
)
SELECT arrival_ms - (arrival_ms % 60000 + 60000) % 60000 AS minute_ms,
       count(*) AS n, max(n_open) AS peak_open, arg_max(n_open, seq) AS last_open
FROM levels
GROUP BY minute_ms
