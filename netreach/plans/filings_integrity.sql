WITH n AS (SELECT count(*) AS rows FROM filings),
d AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM filings)),
checks AS (
  SELECT 'repeated_rows' AS "check", (SELECT rows FROM n) - (SELECT c FROM d) AS value
  UNION ALL SELECT 'territory_rows', count(*) FILTER (WHERE block_code // 10000000000000 >= 57) FROM filings
  UNION ALL SELECT 'satellite_rows', count(*) FILTER (WHERE tech_code = 60) FROM filings
  UNION ALL SELECT 'business_only_rows', count(*) FILTER (WHERE consumer = 0) FROM filings
  UNION ALL SELECT 'null_contract_speed', count(*) FILTER (WHERE max_cir_down IS NULL) FROM filings
  UNION ALL SELECT 'bad_block_code', count(*) FILTER (WHERE block_code < 10000000000000 OR block_code > 999999999999999) FROM filings
  UNION ALL SELECT 'up_above_down', count(*) FILTER (WHERE max_ad_up > max_ad_down) FROM filings
)
SELECT "check", CAST(value AS BIGINT) AS value, (SELECT rows FROM n) AS rows, value = 0 AS ok FROM checks
