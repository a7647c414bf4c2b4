WITH kept AS (
  SELECT block_code AS geoid, CAST(tech_code // 10 AS INTEGER) AS tech, max_ad_down AS ad_dn, max_ad_up AS ad_up
  FROM filings
  WHERE consumer = 1 AND tech_code <> 60 AND block_code // 10000000000000 < 57
), blocks AS (
  SELECT geoid,
         coalesce(max(ad_dn) FILTER (WHERE ad_dn > 1), 0) AS max_dn,
         coalesce(max(ad_up) FILTER (WHERE ad_dn > 1), 0) AS max_up,
         count(*) FILTER (WHERE ad_dn >= 10) AS dn10,
         count(*) FILTER (WHERE ad_dn >= 100) AS dn100,
         count(*) FILTER (WHERE ad_dn >= 250) AS dn250,
         count(*) FILTER (WHERE ad_up >= 100) AS up100,
         count(*) FILTER (WHERE ad_up >= 100 AND tech = 5) AS fiber_100u
  FROM kept GROUP BY geoid
)
SELECT geoid // 10000 AS tract, avg(max_dn) AS max_dn, avg(max_up) AS max_up, avg(dn10) AS dn10,
       avg(dn100) AS dn100, avg(dn250) AS dn250, avg(up100) AS up100, avg(fiber_100u) AS fiber_100u
FROM blocks GROUP BY geoid // 10000
