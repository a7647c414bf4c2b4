WITH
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
, checks AS (
  SELECT 'httpget_repeated_keys' AS "check",
         (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM httpget GROUP BY unit_id, dtime HAVING count(*) > 1)) AS value,
         (SELECT count(*) FROM httpget) AS rows
  UNION ALL SELECT 'datausage_repeated_keys',
         (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM datausage GROUP BY unit_id, dtime HAVING count(*) > 1)),
         (SELECT count(*) FROM datausage)
  UNION ALL SELECT 'httpget_unknown_units',
         (SELECT count(*) FROM httpget h WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.unit_id = h.unit_id)),
         (SELECT count(*) FROM httpget)
  UNION ALL SELECT 'units_without_tract',
         (SELECT count(*) FROM units u WHERE geog_type IN ('tract', 'blockgroup')
            AND NOT EXISTS (SELECT 1 FROM placed p WHERE p.unit_id = u.unit_id)),
         (SELECT count(*) FROM units)
  UNION ALL SELECT 'tracts_without_income',
         (SELECT count(*) FROM tracts WHERE median_income IS NULL OR median_income < 0), (SELECT count(*) FROM tracts)
  UNION ALL SELECT 'negative_income_sentinels',
         (SELECT count(*) FROM tracts WHERE median_income < 0), (SELECT count(*) FROM tracts)
)
SELECT "check", CAST(value AS BIGINT) AS value, CAST(rows AS BIGINT) AS rows, value = 0 AS ok FROM checks
