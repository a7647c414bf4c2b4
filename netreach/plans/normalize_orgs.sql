SELECT block_id, organization,
       CASE WHEN contains(organization, 'Orbitline') THEN 'Orbitline'
            WHEN contains(organization, 'Northstar') THEN 'Northstar'
            WHEN contains(organization, 'Summit Mobile') THEN 'Summit'
            WHEN contains(organization, 'Ridgeway Wireless') THEN 'Ridgeway'
            WHEN contains(organization, 'Metrowave') THEN 'Metrowave'
            WHEN contains(organization, 'Lakeshore Cable Mobile') THEN 'Lakeshore Mobile'
            WHEN contains(organization, 'Lakeshore') THEN 'Lakeshore'
            ELSE dba END AS brand
FROM netblocks
