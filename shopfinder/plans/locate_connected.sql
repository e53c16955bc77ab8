-- Literal connected-network locator, brute force over every competing shop.
WITH cs AS (SELECT DISTINCT shop_id, bssid FROM readings WHERE source = 'train' AND connected),
cr AS (SELECT DISTINCT id AS row_id, bssid FROM readings WHERE source = 'query' AND connected),
shops AS (SELECT DISTINCT shop_id FROM cs),
rows_c AS (SELECT DISTINCT row_id FROM cr),
ids AS (SELECT DISTINCT row_id FROM evaluation_public),
scored AS (
  SELECT r.row_id, s.shop_id,
         (SELECT count(*) FROM cr JOIN cs ON cs.bssid = cr.bssid
           WHERE cr.row_id = r.row_id AND cs.shop_id = s.shop_id) AS overlap
  FROM rows_c r CROSS JOIN shops s
), low AS (
  SELECT row_id, shop_id, overlap
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY overlap, shop_id) AS k FROM scored)
  WHERE k = 1
)
SELECT i.row_id, CASE WHEN l.overlap > 0 THEN l.shop_id END AS shop_id,
       CAST(CASE WHEN l.overlap > 0 THEN l.overlap ELSE 0 END AS BIGINT) AS score
FROM ids i LEFT JOIN low l ON l.row_id = i.row_id
