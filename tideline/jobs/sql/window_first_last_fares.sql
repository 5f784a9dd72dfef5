WITH timed AS (
  SELECT * FROM trips WHERE event_ms IS NOT NULL AND fare IS NOT NULL
),
placed AS (
  SELECT *,
         event_ms - (event_ms % 60000 + 60000) % 60000 AS window_start_ms,
         window_start_ms + 60000 AS window_end_ms
  FROM timed
)
SELECT zone_key, window_start_ms, window_end_ms,
       count(*) AS n,
       first(seq ORDER BY event_ms, seq) AS first_seq,
       first(fare ORDER BY event_ms, seq) AS first_fare,
       last(seq ORDER BY event_ms, seq) AS last_seq,
       last(fare ORDER BY event_ms, seq) AS last_fare
FROM placed
GROUP BY zone_key, window_start_ms, window_end_ms
