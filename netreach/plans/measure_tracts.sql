WITH parts AS (SELECT geoid, pi, geom[pi] AS part FROM tracts, LATERAL range(1, len(geom) + 1) t(pi)),
rings AS (SELECT geoid, pi, ri, part[ri] AS ring FROM parts, LATERAL range(1, len(part) + 1) t(ri)),
edges AS (
  SELECT geoid, pi, ri, ring[vi].x AS x1, ring[vi].y AS y1, ring[vi + 1].x AS x2, ring[vi + 1].y AS y2
  FROM rings, LATERAL range(1, len(ring)) t(vi)
), ring_sums AS (
  SELECT geoid, pi, ri, sum(x1 * y2 - x2 * y1) / 2 AS a,
         sum((x1 + x2) * (x1 * y2 - x2 * y1)) / 6 AS mx, sum((y1 + y2) * (x1 * y2 - x2 * y1)) / 6 AS my
  FROM edges GROUP BY geoid, pi, ri
), signed AS (
  SELECT geoid, CASE WHEN ri = 1 THEN 1 ELSE -1 END * sign(a) AS s, a, mx, my FROM ring_sums
), area AS (
  SELECT geoid, abs(sum(s * a)) AS area,
         sum(s * mx) AS mx, sum(s * my) AS my, sum(s * a) AS sa
  FROM signed GROUP BY geoid
), bounds AS (
  SELECT geoid, min(least(x1, x2)) AS xmin, min(least(y1, y2)) AS ymin, max(greatest(x1, x2)) AS xmax,
         max(greatest(y1, y2)) AS ymax FROM edges GROUP BY geoid
)
SELECT b.geoid, xmin, ymin, xmax, ymax, xmax - xmin AS width, ymax - ymin AS height, coalesce(a.area, 0) AS area,
       CASE WHEN a.sa <> 0 THEN a.mx / a.sa END AS cx, CASE WHEN a.sa <> 0 THEN a.my / a.sa END AS cy
FROM bounds b LEFT JOIN area a ON a.geoid = b.geoid
