WITH feed AS (
  SELECT seq, gateway, event_ms, NULL::BIGINT AS watermark_ms FROM trips WHERE event_ms IS NOT NULL
  UNION ALL
  SELECT seq, gateway, NULL, watermark_ms FROM feed_marks WHERE watermark_ms IS NOT NULL
),
promised AS (
  SELECT *, max(watermark_ms) OVER earlier AS promise_ms
  FROM feed
  WINDOW earlier AS (PARTITION BY gateway ORDER BY seq
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT gateway, count(watermark_ms) AS n_marks,
       count(*) FILTER (watermark_ms < promise_ms) AS n_backward,
       count(event_ms) AS n_trips,
       count(*) FILTER (event_ms < promise_ms) AS n_broken,
       max(promise_ms - event_ms) FILTER (event_ms < promise_ms) AS worst_ms
FROM promised
GROUP BY gateway
