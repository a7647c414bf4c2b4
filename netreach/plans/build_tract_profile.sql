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
SELECT * FROM profile
