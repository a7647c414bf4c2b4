SELECT block_code AS geoid, provider_id AS provider, replace(dba_name, ',', '') AS dba,
       CAST(tech_code // 10 AS INTEGER) AS tech, max_ad_down AS ad_dn, max_ad_up AS ad_up
FROM filings
WHERE consumer = 1 AND tech_code <> 60 AND block_code // 10000000000000 < 57
