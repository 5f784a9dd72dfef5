WITH delays AS (
  SELECT count(*) AS n, list(arrival_ms - event_ms ORDER BY arrival_ms - event_ms) AS ascending
  FROM trips
  WHERE event_ms IS NOT NULL
)
SELECT q::INT AS q, n, ascending[greatest(ceil(q::DOUBLE / 100 * n)::BIGINT, 1)] AS delay_ms
FROM (SELECT *, unnest(range(101)) AS q FROM delays)
