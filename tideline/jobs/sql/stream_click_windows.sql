WITH timed AS (
  SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS event_ms
  FROM (SELECT *, epoch_us(ts) AS micros FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
),
announced AS (
  SELECT DISTINCT user_id, event_ms AS window_start_ms, event_ms + 86400000 AS window_end_ms
  FROM timed
  WHERE event_type = 'click'
),
purchases AS (
  SELECT * FROM timed WHERE event_type = 'purchase'
)
SELECT w.user_id, window_start_ms, window_end_ms,
       count(event_ms) AS n,
       min(event_ms) AS first_purchase_ms,
       sum(value) AS value_sum
FROM announced AS w
LEFT JOIN purchases AS p
  ON p.user_id = w.user_id AND window_start_ms <= event_ms AND event_ms < window_end_ms
GROUP BY w.user_id, window_start_ms, window_end_ms
