WITH f AS (SELECT * FROM filings WHERE consumer = 1),
names AS (
  SELECT provider_id, dba_name AS name,
         row_number() OVER (PARTITION BY provider_id ORDER BY count(*) DESC, dba_name ASC) AS rk
  FROM f WHERE dba_name IS NOT NULL GROUP BY provider_id, dba_name
)
SELECT s.provider_id, n.name, s.rows, s.blocks, s.tracts, s.techs, s.max_down, s.median_down, s.mean_up
FROM (SELECT provider_id, count(*) AS rows, count(DISTINCT block_code) AS blocks,
             count(DISTINCT block_code // 10000) AS tracts, count(DISTINCT tech_code) AS techs,
             max(max_ad_down) AS max_down, quantile_cont(max_ad_down, 0.5) AS median_down, avg(max_ad_up) AS mean_up
      FROM f GROUP BY provider_id) s
LEFT JOIN names n ON n.provider_id = s.provider_id AND n.rk = 1
