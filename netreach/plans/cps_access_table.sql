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
, g AS (
  SELECT 'state' AS grouping, CAST(gestfips AS VARCHAR) AS "group", * FROM ind
  UNION ALL SELECT 'metro', CAST(gtcbsa AS VARCHAR), * FROM ind
  UNION ALL SELECT 'all', 'all', * FROM ind
)
SELECT grouping, "group",
  CASE WHEN sum(hwhhwgt) FILTER (WHERE is_householder) <> 0 THEN round_even(sum(h_at_home * hwhhwgt) FILTER (WHERE is_householder) / sum(hwhhwgt) FILTER (WHERE is_householder), 3) END AS h_at_home, CASE WHEN sum(hwhhwgt) FILTER (WHERE is_householder) <> 0 THEN round_even(sum(h_mobdat * hwhhwgt) FILTER (WHERE is_householder) / sum(hwhhwgt) FILTER (WHERE is_householder), 3) END AS h_mobdat, CASE WHEN sum(hwhhwgt) FILTER (WHERE is_householder) <> 0 THEN round_even(sum(h_highsp * hwhhwgt) FILTER (WHERE is_householder) / sum(hwhhwgt) FILTER (WHERE is_householder), 3) END AS h_highsp,
  CASE WHEN sum(hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0) <> 0 THEN round_even(sum(h_nonuse_cost * hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0) / sum(hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0), 3) END AS h_nonuse_cost,
  CASE WHEN sum(hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0) <> 0 THEN round_even(sum(h_nonuse_no_interest * hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0) / sum(hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0), 3) END AS h_nonuse_no_interest,
  CASE WHEN sum(hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0) <> 0 THEN round_even(sum(h_nonuse_not_available * hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0) / sum(hwhhwgt) FILTER (WHERE is_householder AND h_at_home = 0), 3) END AS h_nonuse_not_available,
  sum(pwsswgt) FILTER (WHERE is_person) AS population, count(*) FILTER (WHERE is_person) AS n,
  CASE WHEN sum(pwsswgt) FILTER (WHERE is_person) <> 0 THEN round_even(sum(p_anywhere * pwsswgt) FILTER (WHERE is_person) / sum(pwsswgt) FILTER (WHERE is_person), 3) END AS p_anywhere, CASE WHEN sum(pwsswgt) FILTER (WHERE is_person) <> 0 THEN round_even(sum(p_at_home * pwsswgt) FILTER (WHERE is_person) / sum(pwsswgt) FILTER (WHERE is_person), 3) END AS p_at_home, CASE WHEN sum(pwsswgt) FILTER (WHERE is_person) <> 0 THEN round_even(sum(p_smartphone * pwsswgt) FILTER (WHERE is_person) / sum(pwsswgt) FILTER (WHERE is_person), 3) END AS p_smartphone,
  CASE WHEN sum(pwsswgt) FILTER (WHERE is_person) <> 0 THEN round_even(sum(p_computer * pwsswgt) FILTER (WHERE is_person) / sum(pwsswgt) FILTER (WHERE is_person), 3) END AS p_computer,
  CASE WHEN sum(pwprmwgt) FILTER (WHERE is_person AND is_respondent) <> 0 THEN round_even(sum(p_email * pwprmwgt) FILTER (WHERE is_person AND is_respondent) / sum(pwprmwgt) FILTER (WHERE is_person AND is_respondent), 3) END AS p_email, CASE WHEN sum(pwprmwgt) FILTER (WHERE is_person AND is_respondent) <> 0 THEN round_even(sum(p_video * pwprmwgt) FILTER (WHERE is_person AND is_respondent) / sum(pwprmwgt) FILTER (WHERE is_person AND is_respondent), 3) END AS p_video
FROM g GROUP BY grouping, "group"
