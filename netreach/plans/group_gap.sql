WITH
mi AS (
  SELECT serial, pernum, met2013, perwt, hhwt, CASE WHEN educ >= 10 THEN 1 ELSE 0 END AS ba,
         CASE WHEN hhincome > 0 THEN ln(hhincome) END AS log_hhinc, CASE WHEN inctot > 0 THEN ln(inctot) END AS log_inc,
         CASE WHEN sex = 1 THEN 'Male' ELSE 'Female' END AS sex,
         CASE WHEN racblk = 2 THEN 'Black' ELSE 'Non-Black' END AS blk,
         CASE WHEN hispan > 0 THEN 'Hispanic' ELSE 'Non-Hispanic' END AS hisp,
         CASE WHEN poverty < 100 THEN 'Below Poverty Line' ELSE 'Above Poverty Line' END AS pov,
         CAST(age // 10 AS INTEGER) AS age_decade,
         CASE WHEN cinethh BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS any_access,
         CASE WHEN cihispeed BETWEEN 10 AND 19 THEN 1 ELSE 0 END AS broadband,
         CASE WHEN cidatapln = 1 THEN 1 ELSE 0 END AS data_plan,
         CASE WHEN cilaptop = 1 THEN 1 ELSE 0 END AS laptop,
         CASE WHEN cismrtphn = 1 THEN 1 ELSE 0 END AS smartphone
  FROM ipums_people WHERE met2013 <> 0 AND gq BETWEEN 1 AND 2
)
, c AS (
  SELECT met2013, 'Sex' AS contrast, sex = 'Female' AS is_low, sex = 'Male' AS is_high, broadband, perwt FROM mi
  UNION ALL SELECT met2013, 'Race', blk = 'Black', blk = 'Non-Black', broadband, perwt FROM mi
  UNION ALL SELECT met2013, 'Ethnicity', hisp = 'Hispanic', hisp = 'Non-Hispanic', broadband, perwt FROM mi
  UNION ALL SELECT met2013, 'Poverty', pov = 'Below Poverty Line', pov = 'Above Poverty Line', broadband, perwt FROM mi
), r AS (
  SELECT met2013, contrast,
         CASE WHEN sum(perwt) FILTER (WHERE is_low) <> 0 THEN sum(broadband * perwt) FILTER (WHERE is_low) / sum(perwt) FILTER (WHERE is_low) END AS lo,
         CASE WHEN sum(perwt) FILTER (WHERE is_high) <> 0 THEN sum(broadband * perwt) FILTER (WHERE is_high) / sum(perwt) FILTER (WHERE is_high) END AS hi
  FROM c GROUP BY met2013, contrast
)
SELECT met2013, contrast, round_even(lo, 3) AS rate_low, round_even(hi, 3) AS rate_high, round_even(hi - lo, 3) AS gap FROM r
