WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before,
         event_ms - ((event_ms % 60000) + 60000) % 60000 + 60000 AS own_end_ms,
         coalesce('=' || zone_key, '') AS zone
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
minutes AS (
  SELECT zone, own_end_ms AS window_end_ms, count(*) AS n, avg(fare) AS fare_avg
  FROM stamped
  WHERE coalesce(own_end_ms > wm_before, true)
  GROUP BY ALL
)
SELECT seq, zone_key, window_end_ms, n, fare_avg
FROM stamped ASOF LEFT JOIN minutes ON stamped.zone = minutes.zone AND wm_before >= window_end_ms
