WITH home AS (
  SELECT identifier, geoid FROM (
    SELECT identifier, geoid, row_number() OVER (PARTITION BY identifier ORDER BY count(*) DESC, geoid) AS rk
    FROM device_pings WHERE geoid IS NOT NULL GROUP BY identifier, geoid)
  WHERE rk = 1
), dev AS (SELECT geoid, count(*) AS devices FROM home GROUP BY geoid),
tract_rows AS (
  SELECT t.geoid, CASE WHEN t.median_income >= 0 THEN t.median_income END AS mhi,
         CASE WHEN t.median_income > 0 THEN round_even(ln(t.median_income), 2) END AS log_mhi,
         t.population, t.n_broadband, coalesce(d.devices, 0) AS devices
  FROM tracts t LEFT JOIN dev d ON d.geoid = t.geoid
), w AS (
  SELECT 'devices' AS weight, mhi, log_mhi, CAST(devices AS DOUBLE) AS wt FROM tract_rows
  UNION ALL SELECT 'population', mhi, log_mhi, CAST(population AS DOUBLE) FROM tract_rows
  UNION ALL SELECT 'subscribers', mhi, log_mhi, CAST(n_broadband AS DOUBLE) FROM tract_rows
), norm AS (SELECT weight, mhi, wt / sum(wt) OVER (PARTITION BY weight) AS s FROM w WHERE mhi IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, CAST(i * 25000 AS DOUBLE) AS lo, CAST((i + 1) * 25000 AS DOUBLE) AS hi
         FROM range(0, 10) t(i)),
hist AS (
  SELECT k.weight, b.bin, b.lo, b.hi,
         coalesce(sum(n.s) FILTER (WHERE n.mhi >= b.lo AND (n.mhi < b.hi OR (b.bin = 9 AND n.mhi = b.hi))), 0) AS share
  FROM (SELECT DISTINCT weight FROM w) k CROSS JOIN bins b LEFT JOIN norm n ON n.weight = k.weight
  GROUP BY k.weight, b.bin, b.lo, b.hi
), means AS (
  SELECT weight, sum(wt * log_mhi) / sum(wt) AS m FROM w WHERE log_mhi IS NOT NULL AND wt IS NOT NULL GROUP BY weight
)
SELECT weight, bin, lo, hi, share FROM hist
UNION ALL
SELECT m.weight, -1, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), d.m - m.m FROM means m JOIN means d ON d.weight = 'devices'
