WITH
speed AS (
  SELECT unit_id, CAST(dtime AS DATE) AS date, avg(bytes_sec // 125000) AS speed, count(*) AS n_tests
  FROM httpget
  WHERE successes <> 0 AND sequence < 5 AND (contains(target, 'mlab') OR contains(target, 'level3'))
    AND address <> '0' AND CAST(dtime AS DATE) <> DATE '2023-02-07'
  GROUP BY unit_id, CAST(dtime AS DATE)
)
SELECT * FROM speed
