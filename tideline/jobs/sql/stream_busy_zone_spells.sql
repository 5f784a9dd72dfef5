WITH feed AS (
  SELECT seq, zone_key, event_ms - ((event_ms % 60000) + 60000) % 60000 AS minute_ms,
         NULL AS watermark_ms
  FROM trips WHERE event_ms IS NOT NULL
  UNION ALL
  SELECT seq, NULL, NULL, watermark_ms FROM feed_marks
),
stamped AS (
  SELECT *, max(watermark_ms) OVER (ORDER BY seq, minute_ms IS NULL) AS wm_before FROM feed
),
not_calm AS (
  SELECT zone_key, minute_ms, count(*) AS n,
         minute_ms - 60000 * row_number() OVER (PARTITION BY zone_key ORDER BY minute_ms) AS run
  FROM stamped
  WHERE minute_ms IS NOT NULL AND coalesce(minute_ms + 60000 > wm_before, true)
  GROUP BY zone_key, minute_ms
  HAVING count(*) >= 5
),
busy AS (
  SELECT * FROM not_calm QUALIFY max(n) OVER (PARTITION BY zone_key, run ORDER BY minute_ms) >= 20
)
SELECT zone_key, min(minute_ms) AS window_start_ms, max(minute_ms) + 60000 AS window_end_ms,
       CAST(sum(n) AS BIGINT) AS n, max(n) AS peak_n,
       if(max(minute_ms) + 120000 <= (SELECT max(watermark_ms) FROM feed_marks),
          'watermark', 'flush') AS closed_by
FROM busy
GROUP BY zone_key, run
