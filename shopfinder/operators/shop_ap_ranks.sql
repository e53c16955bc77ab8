-- Each shop's access points ranked by mean signal, weakest first and strongest first.
SELECT shop_id, bssid, mean_rssi,
       row_number() OVER (PARTITION BY shop_id ORDER BY mean_rssi ASC, bssid ASC) AS rank,
       row_number() OVER (PARTITION BY shop_id ORDER BY mean_rssi DESC, bssid ASC) AS rank_desc
FROM (
  SELECT shop_id, bssid, avg(rssi) AS mean_rssi
  FROM readings WHERE source = 'train' AND rssi IS NOT NULL GROUP BY shop_id, bssid
)
