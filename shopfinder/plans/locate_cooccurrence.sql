-- Co-occurrence locator as a brute-force search over every (query, profiled shop) pair.
WITH prof AS (
  SELECT shop_id, bssid, count(*) AS n FROM readings WHERE source = 'train' GROUP BY shop_id, bssid
), shops AS (
  SELECT DISTINCT shop_id FROM prof
), q AS (
  SELECT DISTINCT id AS row_id, bssid FROM readings WHERE source = 'query'
), ids AS (
  SELECT DISTINCT row_id FROM evaluation_public
), scored AS (
  SELECT i.row_id, s.shop_id,
         (SELECT coalesce(sum(p.n), 0) FROM q JOIN prof p ON p.bssid = q.bssid
           WHERE q.row_id = i.row_id AND p.shop_id = s.shop_id) AS score
  FROM ids i CROSS JOIN shops s
)
SELECT row_id, shop_id, CAST(score AS BIGINT) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, shop_id) AS k FROM scored)
WHERE k = 1
