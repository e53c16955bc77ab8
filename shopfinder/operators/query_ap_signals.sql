-- Per query row_id and access point: reading count, summed and mean signal over all its lines.
SELECT id AS row_id, bssid, count(*) AS n, sum(rssi) AS rssi_sum, avg(rssi) AS rssi_mean
FROM readings WHERE source = 'query' GROUP BY id, bssid
