WITH minutes AS (
  SELECT zone_key, fare,
         event_ms - (event_ms % 60000 + 60000) % 60000 AS happened,
         arrival_ms - (arrival_ms % 60000 + 60000) % 60000 AS arrived
  FROM trips
  WHERE event_ms IS NOT NULL
),
placed AS (
  SELECT *, happened AS window_start_ms, true AS by_event FROM minutes
  UNION ALL
  SELECT *, arrived, false FROM minutes
)
SELECT zone_key, window_start_ms, window_start_ms + 60000 AS window_end_ms,
       count(*) FILTER (by_event) AS n_by_event,
       count(*) FILTER (NOT by_event) AS n_by_arrival,
       count(*) FILTER (by_event AND happened = arrived) AS n_both,
       coalesce(sum(fare) FILTER (by_event), 0) AS fare_by_event,
       coalesce(sum(fare) FILTER (NOT by_event), 0) AS fare_by_arrival
FROM placed
GROUP BY zone_key, window_start_ms
