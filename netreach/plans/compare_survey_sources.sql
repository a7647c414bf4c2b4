WITH
ind AS (
  SELECT *,
    CASE WHEN is_person THEN CASE WHEN peinhome = 1 THEN 1 ELSE 0 END END AS p_at_home,
    CASE WHEN is_person THEN CASE WHEN 1 IN (peinhome, peinwork, peinschl, peincafe, peintrav, peinlico, peinelho, peinothr) THEN 1 ELSE 0 END END AS p_anywhere,
    CASE WHEN is_person THEN CASE WHEN pelaptop = 1 OR pedesktp = 1 THEN 1 ELSE 0 END END AS p_computer,
    CASE WHEN is_person THEN CASE WHEN pemphone = 1 THEN 1 ELSE 0 END END AS p_smartphone,
    CASE WHEN is_person THEN CASE WHEN peemail = 1 THEN 1 ELSE 0 END END AS p_email,
    CASE WHEN is_person THEN CASE WHEN pevideo = 1 THEN 1 ELSE 0 END END AS p_video,
    CASE WHEN is_householder THEN CASE WHEN heinhome = 1 THEN 1 ELSE 0 END END AS h_at_home,
    CASE WHEN is_householder THEN CASE WHEN 1 IN (heinhome, heinwork, heinschl, heincafe, heintrav, heinlico, heinelho, heinothr) THEN 1 ELSE 0 END END AS h_anywhere,
    CASE WHEN is_householder THEN CASE WHEN hehomte1 = 1 THEN 1 ELSE 0 END END AS h_highsp,
    CASE WHEN is_householder THEN CASE WHEN hemobdat = 1 THEN 1 ELSE 0 END END AS h_mobdat,
    CASE WHEN is_householder THEN CASE WHEN heprinoh IN (2, 3) THEN 1 ELSE 0 END END AS h_nonuse_cost,
    CASE WHEN is_householder THEN CASE WHEN heprinoh = 1 THEN 1 ELSE 0 END END AS h_nonuse_no_interest,
    CASE WHEN is_householder THEN CASE WHEN heprinoh = 5 THEN 1 ELSE 0 END END AS h_nonuse_not_available
  FROM (SELECT *, coalesce(prtage >= 3 AND prpertyp <> 3, false) AS is_person,
               coalesce(perrp BETWEEN 1 AND 2 AND hrhtype BETWEEN 1 AND 8, false) AS is_householder,
               coalesce(puelgflg = 20, false) AS is_respondent FROM cps_people)
)
,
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
, cps AS (
  SELECT gtcbsa AS metro, sum(pwsswgt) FILTER (WHERE is_person) AS population,
         CASE WHEN sum(hwhhwgt) FILTER (WHERE is_householder) <> 0 THEN round_even(sum(h_highsp * hwhhwgt) FILTER (WHERE is_householder) / sum(hwhhwgt) FILTER (WHERE is_householder), 3) END AS h_highsp
  FROM ind GROUP BY gtcbsa
), top AS (
  SELECT metro, population, h_highsp AS cps_rate FROM cps WHERE metro IS NOT NULL AND metro <> 0
  ORDER BY population DESC NULLS LAST, metro LIMIT 20
), acs AS (SELECT met2013, CASE WHEN sum(hhwt) <> 0 THEN sum(broadband * hhwt) / sum(hhwt) END AS broadband, sum(perwt) AS perwt FROM mi GROUP BY met2013),
side AS (
  SELECT CAST(t.metro AS INTEGER) AS metro, t.cps_rate, a.broadband AS acs_rate, t.population / a.perwt AS pop_ratio
  FROM top t LEFT JOIN acs a ON a.met2013 = t.metro
)
SELECT metro, cps_rate, acs_rate, pop_ratio, CAST(NULL AS DOUBLE) AS r FROM side
UNION ALL
SELECT 0, NULL, NULL, NULL, corr(cps_rate, acs_rate) FROM side
