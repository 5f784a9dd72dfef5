WITH stamped AS (
  SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
  FROM trips
  WHERE event_ms IS NOT NULL
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
  SELECT *, coalesce(event_ms < wm_before, false) AS is_late FROM stamped
)
SELECT seq, zone_key, event_ms, is_late,
       CASE WHEN NOT is_late THEN row_number() OVER released END AS release_no,
       CASE WHEN NOT is_late THEN event_ms - lag(event_ms) OVER released END AS pause_ms
FROM judged
WINDOW released AS (PARTITION BY zone_key, is_late ORDER BY event_ms, seq)
