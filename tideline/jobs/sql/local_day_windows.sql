WITH zoned AS (
  SELECT city_id, duration_s, event_ms,
         CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%')
              THEN time_zone ELSE 'UTC' END AS region
  FROM deliveries LEFT JOIN cities USING (city_id)
  WHERE event_ms >= epoch_ms(TIMESTAMP '1900-01-01')
    AND event_ms < epoch_ms(TIMESTAMP '3000-01-01')
),
dated AS (
  SELECT *, timezone(region, timezone('UTC', make_timestamp(event_ms * 1000)))::DATE AS local_date
  FROM zoned
)
SELECT city_id, local_date,
       epoch_ms(timezone(region, local_date::TIMESTAMP)) AS window_start_ms,
       epoch_ms(timezone(region, (local_date + 1)::TIMESTAMP)) AS window_end_ms,
       count(*) AS n, avg(duration_s) AS duration_avg
FROM dated
GROUP BY city_id, region, local_date
