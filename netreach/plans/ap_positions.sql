WITH
clean AS (
  SELECT lower(mac) AS bssid, ssid, first_seen,
         CAST(timezone('America/Chicago', CAST(first_seen AS TIMESTAMPTZ)) AS TIMESTAMP) AS local_time,
         channel, rssi, lat, lon, accuracy_m
  FROM ap_sightings
  WHERE type = 'WIFI' AND epoch_us(first_seen) > 0 AND lat IS NOT NULL AND lon IS NOT NULL
    AND NOT (lat = 0 AND lon = 0) AND lower(mac) <> '00:00:00:00:00:00'
)
, pos AS (SELECT bssid, avg(lat) AS lat, avg(lon) AS lon, count(*) AS n_positions
          FROM (SELECT DISTINCT bssid, lat, lon FROM clean) GROUP BY bssid)
SELECT p.bssid, p.lat, p.lon, p.n_positions, s.n AS n_sightings
FROM pos p JOIN (SELECT bssid, count(*) AS n FROM clean GROUP BY bssid) s ON s.bssid = p.bssid
