WITH timed AS (
  SELECT *,
         (micros - (micros % 1000 + 1000) % 1000) // 1000 AS event_ms,
         (event_ms - (event_ms % 604800000 + 604800000) % 604800000) // 604800000 AS landing_no
  FROM (SELECT *, epoch_us(ts) AS micros FROM events WHERE ts IS NOT NULL)
),
flagged AS (
  SELECT *,
         coalesce(event_ms - lag(event_ms) OVER by_time >= 1800000, true) AS opens,
         coalesce(lead(event_ms) OVER by_time - event_ms >= 1800000, true) AS ends
  FROM timed
  WINDOW by_time AS (PARTITION BY user_id ORDER BY event_ms)
),
landings AS (
  SELECT landing_no, max(event_ms) - 500 AS watermark_ms,
         count(*) AS n_in,
         count(*) FILTER (opens) AS n_opened
  FROM flagged
  GROUP BY landing_no
),
closed AS (
  SELECT *,
         (SELECT count(*) FROM flagged WHERE ends AND event_ms + 1800000 <= watermark_ms) AS so_far
  FROM landings
)
SELECT * EXCLUDE (so_far),
       so_far - lag(so_far, 1, 0) OVER in_order AS n_emitted,
       (sum(n_opened) OVER in_order - so_far)::BIGINT AS n_open
FROM closed
WINDOW in_order AS (ORDER BY landing_no)
