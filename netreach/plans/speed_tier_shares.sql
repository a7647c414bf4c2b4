WITH k AS (
  SELECT block_code // 10000000000000 AS state, max_ad_down AS ad_dn
  FROM filings WHERE consumer = 1 AND tech_code <> 60 AND block_code // 10000000000000 < 57
), c AS (
  SELECT state, CAST(CASE WHEN ad_dn < 0 OR ad_dn > 1000 THEN NULL WHEN ad_dn <= 0.5 THEN 1 WHEN ad_dn <= 1 THEN 2
            WHEN ad_dn <= 2 THEN 3 WHEN ad_dn <= 5 THEN 4 WHEN ad_dn <= 25 THEN 5 WHEN ad_dn <= 100 THEN 6
            WHEN ad_dn <= 500 THEN 7 WHEN ad_dn <= 1000 THEN 8 END AS INTEGER) AS speed_class FROM k
)
SELECT state, speed_class, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM c GROUP BY state, speed_class
