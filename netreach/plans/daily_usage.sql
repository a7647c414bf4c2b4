WITH
usage AS (
  SELECT * FROM (
    SELECT unit_id, CAST(dtime AS DATE) AS date,
           sum(cust_wired_tx_bytes) / 1e9 AS wired_tx_gb, sum(cust_wired_rx_bytes) / 1e9 AS wired_rx_gb,
           sum(cust_wifi_tx_bytes) / 1e9 AS wifi_tx_gb, sum(cust_wifi_rx_bytes) / 1e9 AS wifi_rx_gb,
           sum(cust_wired_tx_bytes + cust_wifi_tx_bytes) / 1e9 AS tx_gb,
           sum(cust_wired_rx_bytes + cust_wifi_rx_bytes) / 1e9 AS rx_gb
    FROM datausage WHERE CAST(dtime AS DATE) <> DATE '2023-02-07'
    GROUP BY unit_id, CAST(dtime AS DATE))
  WHERE tx_gb < 1000 OR tx_gb IS NULL
)
SELECT * FROM usage
