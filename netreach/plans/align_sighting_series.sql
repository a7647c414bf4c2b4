WITH s AS (SELECT CAST(first_seen AS DATE) AS date, lower(mac) AS mac, type FROM ap_sightings WHERE epoch_us(first_seen) > 0),
w AS (SELECT date, count(DISTINCT mac) AS wifi FROM s WHERE type = 'WIFI' GROUP BY date),
b AS (SELECT date, count(DISTINCT mac) AS bt FROM s WHERE type IN ('BT', 'BLE') GROUP BY date)
SELECT coalesce(w.date, b.date) AS date, coalesce(w.wifi, 0) AS wifi, coalesce(b.bt, 0) AS bt
FROM w FULL OUTER JOIN b ON w.date = b.date
WHERE coalesce(w.date, b.date) > DATE '2023-01-01' AND coalesce(w.date, b.date) < DATE '2023-12-31'
