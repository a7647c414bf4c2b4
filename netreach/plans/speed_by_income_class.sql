WITH
speed AS (
  SELECT unit_id, CAST(dtime AS DATE) AS date, avg(bytes_sec // 125000) AS speed, count(*) AS n_tests
  FROM httpget
  WHERE successes <> 0 AND sequence < 5 AND (contains(target, 'mlab') OR contains(target, 'level3'))
    AND address <> '0' AND CAST(dtime AS DATE) <> DATE '2023-02-07'
  GROUP BY unit_id, CAST(dtime AS DATE)
)
,
classes AS (
  SELECT geoid, log_mhi, mhi_rank,
         CASE WHEN mhi_rank < 0.25 THEN 'low' WHEN mhi_rank > 0.75 THEN 'high' ELSE 'mid' END AS mhi_class
  FROM (
    SELECT geoid, log_mhi,
           CASE WHEN log_mhi IS NOT NULL THEN
             (rank() OVER (ORDER BY log_mhi) + (count(*) OVER (PARTITION BY log_mhi) - 1) / 2.0)
             / count(*) OVER () END AS mhi_rank
    FROM (SELECT geoid, CASE WHEN median_income > 0 THEN round_even(ln(median_income), 2) END AS log_mhi FROM tracts))
)
,
parts AS (SELECT geoid, pi, geom[pi] AS part FROM tracts, LATERAL range(1, len(geom) + 1) t(pi)),
rings AS (SELECT geoid, pi, ri, part[ri] AS ring FROM parts, LATERAL range(1, len(part) + 1) t(ri)),
edges AS (
  SELECT geoid, pi, ri, ring[vi].x AS x1, ring[vi].y AS y1, ring[vi + 1].x AS x2, ring[vi + 1].y AS y2
  FROM rings, LATERAL range(1, len(ring)) t(vi)
),
pts AS (
  SELECT unit_id, longitude AS px, latitude AS py FROM units
  WHERE geog_type IN ('tract', 'blockgroup') AND longitude IS NOT NULL AND latitude IS NOT NULL
),
ring_tests AS (
  SELECT p.unit_id, e.geoid, e.pi, e.ri,
         sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py)
                   AND p.px < (e.x2 - e.x1) * (p.py - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1 AS odd,
         bool_or((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) = 0
                 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM pts p JOIN edges e ON true GROUP BY p.unit_id, e.geoid, e.pi, e.ri
),
part_tests AS (
  SELECT unit_id, geoid, pi,
         bool_or(ri = 1 AND odd AND NOT on_edge) AND NOT bool_or(ri > 1 AND (odd OR on_edge)) AS inside
  FROM ring_tests GROUP BY unit_id, geoid, pi
),
placed AS (SELECT unit_id, min(geoid) AS geoid FROM part_tests WHERE inside GROUP BY unit_id)
SELECT s.date, c.mhi_class, quantile_cont(s.speed, 0.25) AS p25, quantile_cont(s.speed, 0.5) AS p50,
       quantile_cont(s.speed, 0.75) AS p75, quantile_cont(s.speed, 0.9) AS p90, count(*) AS n_units
FROM speed s JOIN placed u ON u.unit_id = s.unit_id JOIN classes c ON c.geoid = u.geoid
WHERE s.speed IS NOT NULL GROUP BY s.date, c.mhi_class
