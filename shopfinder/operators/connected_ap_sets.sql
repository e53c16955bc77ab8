-- Distinct connected access points of every shop and of every query row_id that has any.
SELECT side, key, aps, CAST(len(aps) AS BIGINT) AS n_aps
FROM (
  SELECT 'shop' AS side, shop_id AS key, list_sort(list_distinct(list(bssid))) AS aps
  FROM readings WHERE source = 'train' AND connected GROUP BY shop_id
  UNION ALL
  SELECT 'query' AS side, CAST(id AS VARCHAR) AS key, list_sort(list_distinct(list(bssid))) AS aps
  FROM readings WHERE source = 'query' AND connected GROUP BY id
)
