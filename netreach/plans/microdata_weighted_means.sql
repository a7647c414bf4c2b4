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
SELECT met2013, 'perwt' AS weight, CASE WHEN sum(perwt) <> 0 THEN sum(broadband * perwt) / sum(perwt) END AS broadband, CASE WHEN sum(perwt) <> 0 THEN sum(any_access * perwt) / sum(perwt) END AS any_access, CASE WHEN sum(perwt) <> 0 THEN sum(data_plan * perwt) / sum(perwt) END AS data_plan, CASE WHEN sum(perwt) <> 0 THEN sum(ba * perwt) / sum(perwt) END AS ba, CASE WHEN sum(perwt) <> 0 THEN sum(log_hhinc * perwt) / sum(perwt) END AS log_hhinc, count(*) AS n FROM mi GROUP BY met2013
UNION ALL
SELECT met2013, 'hhwt', CASE WHEN sum(hhwt) <> 0 THEN sum(broadband * hhwt) / sum(hhwt) END AS broadband, CASE WHEN sum(hhwt) <> 0 THEN sum(any_access * hhwt) / sum(hhwt) END AS any_access, CASE WHEN sum(hhwt) <> 0 THEN sum(data_plan * hhwt) / sum(hhwt) END AS data_plan, CASE WHEN sum(hhwt) <> 0 THEN sum(ba * hhwt) / sum(hhwt) END AS ba, CASE WHEN sum(hhwt) <> 0 THEN sum(log_hhinc * hhwt) / sum(hhwt) END AS log_hhinc, count(*) FROM mi GROUP BY met2013
