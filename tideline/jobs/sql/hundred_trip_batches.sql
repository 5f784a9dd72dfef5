WITH numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY zone_key ORDER BY seq) + 99) // 100 AS batch_no
  FROM trips
)
SELECT zone_key, batch_no, count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(fare) AS fare_sum, CASE WHEN count(*) = 100 THEN 'count' ELSE 'flush' END AS closed_by
FROM numbered
GROUP BY zone_key, batch_no
