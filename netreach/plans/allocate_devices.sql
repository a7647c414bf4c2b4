WITH classes AS (
  SELECT geoid, population,
         CASE WHEN mhi_rank < 0.25 THEN 'low' WHEN mhi_rank > 0.75 THEN 'high' ELSE 'mid' END AS mhi_class
  FROM (
    SELECT geoid, population, CASE WHEN log_mhi IS NOT NULL THEN
             (rank() OVER (ORDER BY log_mhi) + (count(*) OVER (PARTITION BY log_mhi) - 1) / 2.0)
             / count(*) OVER () END AS mhi_rank
    FROM (SELECT geoid, population, CASE WHEN median_income > 0 THEN round_even(ln(median_income), 2) END AS log_mhi FROM tracts))
), s AS (SELECT mhi_class AS stratum, CAST(sum(population) AS BIGINT) AS population FROM classes WHERE population > 0 GROUP BY mhi_class)
SELECT stratum, population, population / sum(population) OVER () AS share,
       population / sum(population) OVER () * 25 AS devices,
       CAST(greatest(round_even(population / sum(population) OVER () * 25, 0), 0) AS BIGINT) AS rounded
FROM s
