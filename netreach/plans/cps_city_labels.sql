SELECT hrhhid, pulineno,
       CASE WHEN gtcbsa = 19100 THEN 'Plains' WHEN gtcbsa = 35620 THEN 'Harbor' WHEN gtcbsa = 31080 THEN 'Bayside'
            WHEN gtcbsa = 16980 AND gtco = 1 THEN 'Lakeview Core' WHEN gtcbsa = 16980 THEN 'Lakeview' END AS city
FROM cps_people
