WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 60000 + 60000) % 60000 AS window_start_ms,
         window_start_ms + 60000 AS window_end_ms
  FROM timed
),
minutes AS (
  SELECT zone_key, window_start_ms, window_end_ms, count(*) AS n,
         coalesce(sum(count(*)) OVER five_before, 0)::BIGINT AS n_before
  FROM placed
  GROUP BY zone_key, window_start_ms, window_end_ms
  WINDOW five_before AS (PARTITION BY zone_key ORDER BY window_start_ms
                         RANGE BETWEEN 300000 PRECEDING AND 1 PRECEDING)
)
SELECT *, 5 * n / nullif(n_before, 0) AS ratio FROM minutes WHERE n >= 10 AND 5 * n >= 3 * n_before
