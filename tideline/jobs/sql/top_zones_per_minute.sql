WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL AND zone_key IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 60000 + 60000) % 60000 - steps_back * 60000 AS window_start_ms,
         window_start_ms + 300000 AS window_end_ms
  FROM (SELECT *, unnest(range(5)) AS steps_back FROM timed)
  WHERE event_ms < window_end_ms
)
SELECT window_start_ms, window_end_ms,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, zone_key)::INT
         AS zone_rank,
       zone_key, count(*) AS n, sum(fare) AS fare_sum
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
QUALIFY zone_rank <= 10
