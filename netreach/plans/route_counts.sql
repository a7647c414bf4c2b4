WITH seen AS (
  SELECT * FROM ap_sightings
  WHERE epoch_us(first_seen) > 0 AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    AND lower(trim(mac)) <> '00:00:00:00:00:00'
), fix AS (
  SELECT first_seen, lat, lon, accuracy_m AS acc FROM seen
  QUALIFY row_number() OVER (PARTITION BY first_seen ORDER BY accuracy_m NULLS LAST, lat, lon) = 1
), counts AS (
  SELECT first_seen,
         count(DISTINCT lower(mac)) FILTER (type = 'WIFI') AS n_wifi,
         count(DISTINCT lower(mac)) FILTER (type IN ('LTE', 'GSM')) AS n_cell,
         count(DISTINCT lower(mac)) FILTER (type IN ('BT', 'BLE')) AS n_bt
  FROM seen GROUP BY first_seen
)
SELECT first_seen, timezone('America/Chicago', first_seen::TIMESTAMPTZ) AS time, n_wifi, n_cell, n_bt, lat, lon, acc
FROM counts JOIN fix USING (first_seen)
