WITH m AS (SELECT CASE WHEN median_income >= 0 THEN median_income END AS mhi, population FROM tracts),
w AS (
  SELECT 'population' AS weight, mhi, population / sum(population) OVER () AS wt FROM m WHERE mhi IS NOT NULL
  UNION ALL SELECT 'unweighted', mhi, 1.0 / count(*) OVER () FROM m WHERE mhi IS NOT NULL
), bins AS (SELECT CAST(i AS INTEGER) AS bin, CAST(i * 25000 AS DOUBLE) AS lo, CAST((i + 1) * 25000 AS DOUBLE) AS hi FROM range(0, 10) t(i))
SELECT k.weight, b.bin, b.lo, b.hi,
       coalesce(sum(w.wt) FILTER (WHERE w.mhi >= b.lo AND (w.mhi < b.hi OR (b.bin = 9 AND w.mhi = b.hi))), 0) AS share
FROM (SELECT DISTINCT weight FROM w) k CROSS JOIN bins b LEFT JOIN w ON w.weight = k.weight
GROUP BY k.weight, b.bin, b.lo, b.hi
