-- Each query's access points ranked by summed signal ascending and by mean signal descending.
SELECT row_id, bssid, rssi_sum, rssi_mean,
       row_number() OVER (PARTITION BY row_id ORDER BY rssi_sum ASC, bssid ASC) AS rank,
       row_number() OVER (PARTITION BY row_id ORDER BY rssi_mean DESC, bssid ASC) AS rank_desc
FROM (
  SELECT id AS row_id, bssid, sum(rssi) AS rssi_sum, avg(rssi) AS rssi_mean
  FROM readings WHERE source = 'query' AND rssi IS NOT NULL GROUP BY id, bssid
)
