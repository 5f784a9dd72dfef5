WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 60000 + 60000) % 60000 AS window_start_ms,
         window_start_ms + 60000 AS window_end_ms
  FROM timed
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(fare) AS n_fares,
       max(fare) - min(fare) AS fare_range,
       stddev_samp(fare) AS fare_stddev
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
