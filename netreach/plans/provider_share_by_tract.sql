WITH filed AS (
  SELECT DISTINCT block_code // 10000 AS tract, block_code AS geoid, provider_id AS provider
  FROM filings WHERE consumer = 1 AND tech_code <> 60 AND block_code // 10000000000000 < 57
), whole AS (
  SELECT tract, count(DISTINCT geoid) AS tract_blocks, count(DISTINCT provider) AS providers FROM filed GROUP BY tract
)
SELECT tract, provider, count(DISTINCT geoid) AS blocks, any_value(tract_blocks) AS tract_blocks,
       count(DISTINCT geoid) / any_value(tract_blocks) AS share, any_value(providers) AS providers,
       any_value(providers) = 1 AS sole
FROM filed JOIN whole USING (tract) GROUP BY tract, provider
