SELECT period_id, route_key, count(*) AS n, avg(duration_s) AS duration_avg
FROM deliveries JOIN report_periods ON start_ms <= event_ms AND event_ms < end_ms
GROUP BY period_id, route_key
