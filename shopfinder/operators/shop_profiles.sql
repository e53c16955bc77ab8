-- Per shop and access point: reading count, share of the shop's readings, mean signal, any connection.
SELECT shop_id, bssid, n, n / sum(n) OVER (PARTITION BY shop_id) AS share, mean_rssi, connected
FROM (
  SELECT shop_id, bssid, count(*) AS n, avg(rssi) AS mean_rssi, bool_or(connected) AS connected
  FROM readings WHERE source = 'train' GROUP BY shop_id, bssid
)
