WITH dated AS (
  SELECT route_key, duration_s, make_timestamp(event_ms * 1000) AS moment
  FROM deliveries
  WHERE event_ms >= epoch_ms(TIMESTAMP '1900-01-01')
    AND event_ms < epoch_ms(TIMESTAMP '3000-01-01')
),
placed AS (
  SELECT *, 'week' AS grain, date_trunc('week', moment) AS opens, INTERVAL 7 DAY AS lasts FROM dated
  UNION ALL
  SELECT *, 'month', date_trunc('month', moment), INTERVAL 1 MONTH FROM dated
)
SELECT grain, route_key,
       epoch_ms(opens) AS window_start_ms, epoch_ms(opens + lasts) AS window_end_ms,
       count(*) AS n, avg(duration_s) AS duration_avg
FROM placed
GROUP BY grain, route_key, opens, lasts
