WITH timed AS (
  SELECT *
  FROM trips
  WHERE event_ms IS NOT NULL
  QUALIFY trip_id IS NULL OR seq = min(seq) OVER (PARTITION BY trip_id)
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 60000 + 60000) % 60000 AS window_start_ms,
         window_start_ms + 60000 AS window_end_ms
  FROM timed
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(*) AS n,
       sum(fare) AS fare_sum
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
