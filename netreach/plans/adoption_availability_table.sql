WITH
profile AS (
  SELECT geoid, name, place, population, households, mhi,
         CASE WHEN mhi > 0 THEN round_even(ln(mhi), 2) END AS log_mhi,
         CASE WHEN households <> 0 AND round_even(n_broadband / households, 3) >= 0 THEN round_even(n_broadband / households, 3) END AS f_broadband,
         CASE WHEN households <> 0 AND round_even(n_computer / households, 3) >= 0 THEN round_even(n_computer / households, 3) END AS f_computer,
         CASE WHEN adults_25 <> 0 AND round_even(n_ba / adults_25, 3) >= 0 THEN round_even(n_ba / adults_25, 3) END AS f_ba,
         CASE WHEN population <> 0 AND round_even(n_black / population, 3) >= 0 THEN round_even(n_black / population, 3) END AS f_black,
         CASE WHEN population <> 0 AND round_even(n_hispanic / population, 3) >= 0 THEN round_even(n_hispanic / population, 3) END AS f_hispanic,
         households - n_broadband AS hh_no_broadband,
         CASE WHEN children <> 0 AND 1 - children_no_internet / children >= 0 THEN 1 - children_no_internet / children END AS children_access
  FROM (SELECT *, CASE WHEN median_income >= 0 THEN median_income END AS mhi FROM tracts)
)
,
kept AS (
  SELECT block_code AS geoid, CAST(tech_code // 10 AS INTEGER) AS tech, max_ad_down AS ad_dn, max_ad_up AS ad_up
  FROM filings WHERE consumer = 1 AND tech_code <> 60 AND block_code // 10000000000000 < 57
), blocks AS (
  SELECT geoid, coalesce(max(ad_dn) FILTER (WHERE ad_dn > 1), 0) AS max_dn,
         count(*) FILTER (WHERE ad_dn >= 100) AS dn100,
         count(*) FILTER (WHERE ad_up >= 100 AND tech = 5) AS fiber_100u
  FROM kept GROUP BY geoid
), avail AS (
  SELECT geoid // 10000 AS tract, avg(max_dn) AS max_dn, avg(dn100) AS dn100, avg(fiber_100u) AS fiber_100u
  FROM blocks GROUP BY geoid // 10000
), providers AS (
  SELECT block_code // 10000 AS tract, count(DISTINCT provider_id) AS nisp,
         count(DISTINCT provider_id) FILTER (WHERE max_ad_down >= 25 AND max_ad_up >= 3) AS n25a,
         count(DISTINCT provider_id) FILTER (WHERE max_ad_down >= 100 AND max_ad_up >= 10) AS n100a,
         max(max_ad_down) AS maxdowna
  FROM filings WHERE consumer = 1 AND block_code // 10000000000000 < 57 GROUP BY block_code // 10000
), joined AS (
  SELECT p.geoid, p.place, p.households, p.f_broadband, p.log_mhi, p.f_ba, v.nisp, v.n25a, v.n100a, v.maxdowna,
         a.max_dn, a.dn100, a.fiber_100u
  FROM profile p LEFT JOIN providers v ON v.tract = p.geoid LEFT JOIN avail a ON a.tract = p.geoid
)
SELECT * FROM joined
