WITH f AS (
  SELECT block_code // 10000 AS tract, provider_id, max_ad_down, max_ad_up, max_cir_down, max_cir_up
  FROM filings WHERE consumer = 1
), t AS (
  SELECT tract,
         count(DISTINCT provider_id) AS nisp,
         count(DISTINCT provider_id) FILTER (WHERE max_ad_down >= 25 AND max_ad_up >= 3) AS n25a,
         count(DISTINCT provider_id) FILTER (WHERE max_ad_down >= 100 AND max_ad_up >= 10) AS n100a,
         count(DISTINCT provider_id) FILTER (WHERE max_cir_down >= 25 AND max_cir_up >= 3) AS n25c,
         count(DISTINCT provider_id) FILTER (WHERE max_cir_down >= 100 AND max_cir_up >= 10) AS n100c,
         max(max_ad_down) AS maxdowna, max(max_cir_down) AS maxdownc
  FROM f WHERE tract // 1000000000 < 57 GROUP BY tract
)
SELECT tract, nisp, n25a, n100a, n25c, n100c, maxdowna,
       CAST(CASE WHEN maxdowna < 0 OR maxdowna > 1000 THEN NULL WHEN maxdowna <= 0.5 THEN 1 WHEN maxdowna <= 1 THEN 2
            WHEN maxdowna <= 2 THEN 3 WHEN maxdowna <= 5 THEN 4 WHEN maxdowna <= 25 THEN 5 WHEN maxdowna <= 100 THEN 6
            WHEN maxdowna <= 500 THEN 7 WHEN maxdowna <= 1000 THEN 8 END AS INTEGER) AS amax_cat,
       maxdownc,
       CAST(CASE WHEN maxdownc < 0 OR maxdownc > 1000 THEN NULL WHEN maxdownc <= 0.5 THEN 1 WHEN maxdownc <= 1 THEN 2
            WHEN maxdownc <= 2 THEN 3 WHEN maxdownc <= 5 THEN 4 WHEN maxdownc <= 25 THEN 5 WHEN maxdownc <= 100 THEN 6
            WHEN maxdownc <= 500 THEN 7 WHEN maxdownc <= 1000 THEN 8 END AS INTEGER) AS cmax_cat
FROM t
