WITH
classes AS (
  SELECT geoid, log_mhi, mhi_rank,
         CASE WHEN mhi_rank < 0.25 THEN 'low' WHEN mhi_rank > 0.75 THEN 'high' ELSE 'mid' END AS mhi_class
  FROM (
    SELECT geoid, log_mhi,
           CASE WHEN log_mhi IS NOT NULL THEN
             (rank() OVER (ORDER BY log_mhi) + (count(*) OVER (PARTITION BY log_mhi) - 1) / 2.0)
             / count(*) OVER () END AS mhi_rank
    FROM (SELECT geoid, CASE WHEN median_income > 0 THEN round_even(ln(median_income), 2) END AS log_mhi FROM tracts))
)
SELECT * FROM classes
