WITH times AS (
  SELECT *, lead(event_ms) OVER (PARTITION BY zone_key ORDER BY event_ms) AS next_ms
  FROM (SELECT DISTINCT zone_key, event_ms FROM trips WHERE event_ms IS NOT NULL)
)
SELECT zone_key, event_ms AS last_event_ms, event_ms + 60000 AS alert_ms
FROM times
WHERE coalesce(next_ms >= alert_ms, true) AND alert_ms <= (SELECT max(event_ms) - 500 FROM trips)
