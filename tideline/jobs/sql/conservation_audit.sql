WITH shaped AS (
  SELECT *, unnest(['tumbling', 'sliding', 'sampling']) AS shape,
         unnest([1000, 1000, 300]) AS size_ms, unnest([1000, 500, 1000]) AS slide_ms
  FROM (SELECT *, max(event_ms) OVER earlier - 500 AS wm_before
        FROM trips
        WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
),
counted AS (
  SELECT *, len(ends) AS n_pairs, len([e FOR e IN ends IF e <= wm_before]) AS n_missed
  FROM (SELECT *, range(event_ms - (event_ms % slide_ms + slide_ms) % slide_ms + size_ms,
                        event_ms, -slide_ms) AS ends
        FROM shaped)
)
SELECT shape, zone_key, count(*) AS n_trips,
       count(*) FILTER (event_ms IS NULL) AS n_untimed,
       count(*) FILTER (n_pairs = 0) AS n_unassigned,
       coalesce(sum(n_pairs - n_missed), 0)::BIGINT AS n_counted,
       coalesce(sum(n_missed), 0)::BIGINT AS n_late,
       coalesce(sum(fare * (n_pairs - n_missed)), 0) AS fare_counted,
       coalesce(sum(fare * n_missed), 0) AS fare_late
FROM counted
GROUP BY shape, zone_key
