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
SELECT hrhhid, pulineno, is_person, is_householder, is_respondent, p_at_home, p_anywhere, p_computer, p_smartphone, p_email, p_video, h_at_home, h_anywhere, h_highsp, h_mobdat, h_nonuse_cost, h_nonuse_no_interest, h_nonuse_not_available FROM ind
