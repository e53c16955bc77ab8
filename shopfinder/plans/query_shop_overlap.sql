-- Every (query, shop) pair sharing an access point, with the shared count and co-occurrence.
WITH prof AS (
  SELECT shop_id, bssid, count(*) AS n FROM readings WHERE source = 'train' GROUP BY shop_id, bssid
), q AS (
  SELECT DISTINCT id AS row_id, bssid FROM readings WHERE source = 'query'
)
SELECT q.row_id, p.shop_id, count(*) AS shared, CAST(sum(p.n) AS BIGINT) AS cooccurrence
FROM q JOIN prof p ON p.bssid = q.bssid GROUP BY q.row_id, p.shop_id
