WITH u AS (
  SELECT unit_id, avg(speed) AS speed FROM {daily_speed} WHERE speed IS NOT NULL GROUP BY unit_id
), m AS (
  SELECT geoid, count(*) AS units, quantile_cont(speed, 0.5) AS measured FROM u JOIN {units_in_tracts} USING (unit_id) GROUP BY geoid
)
SELECT m.geoid, c.mhi_class, m.units, m.measured, CAST(o.maxdowna AS DOUBLE) AS advertised,
       m.measured / nullif(o.maxdowna, 0) AS ratio
FROM m LEFT JOIN {tract_provider_counts} o ON o.tract = m.geoid LEFT JOIN {income_classes} c ON c.geoid = m.geoid
