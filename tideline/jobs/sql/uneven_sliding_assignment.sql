WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 300 + 300) % 300 - steps_back * 300 AS window_start_ms,
         window_start_ms + 1000 AS window_end_ms
  FROM (SELECT *, unnest(range(4)) AS steps_back FROM timed)
  WHERE event_ms < window_end_ms
)
SELECT seq, zone_key, event_ms, window_start_ms, window_end_ms FROM placed
