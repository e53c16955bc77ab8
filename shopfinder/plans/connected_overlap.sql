-- Every (query, shop) pair whose connected access points overlap, with the overlap size.
WITH cs AS (
  SELECT DISTINCT shop_id, bssid FROM readings WHERE source = 'train' AND connected
), cq AS (
  SELECT DISTINCT id AS row_id, bssid FROM readings WHERE source = 'query' AND connected
)
SELECT cq.row_id, cs.shop_id, count(*) AS overlap
FROM cq JOIN cs ON cs.bssid = cq.bssid GROUP BY cq.row_id, cs.shop_id
