-- Normalised share locator over every (query, profiled shop) pair; exact fraction order.
WITH prof AS (
  SELECT shop_id, bssid, count(*) AS n FROM readings WHERE source = 'train' GROUP BY shop_id, bssid
), tot AS (
  SELECT shop_id, sum(n) AS total, count(*) AS width FROM prof GROUP BY shop_id
), q AS (
  SELECT DISTINCT id AS row_id, bssid FROM readings WHERE source = 'query'
), qs AS (
  SELECT row_id, count(*) AS q_size FROM q GROUP BY row_id
), ids AS (
  SELECT DISTINCT row_id FROM evaluation_public
), hits AS (
  SELECT q.row_id, p.shop_id, sum(p.n) AS num FROM q JOIN prof p ON p.bssid = q.bssid GROUP BY ALL
), scored AS (
  SELECT i.row_id, t.shop_id, coalesce(h.num, 0) AS num,
         t.total * least(coalesce(qs.q_size, 0), t.width) AS den
  FROM ids i CROSS JOIN tot t
  LEFT JOIN qs ON qs.row_id = i.row_id
  LEFT JOIN hits h ON h.row_id = i.row_id AND h.shop_id = t.shop_id
), ranked AS (
  SELECT a.row_id, a.shop_id, a.num, a.den,
         (SELECT count(*) FROM scored b
           WHERE b.row_id = a.row_id AND b.den > 0
             AND (a.den = 0 OR CAST(b.num AS HUGEINT) * a.den > CAST(a.num AS HUGEINT) * b.den)) AS better
  FROM scored a
)
SELECT row_id, shop_id, CASE WHEN den = 0 THEN 0.0 ELSE num / den END AS score
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY better, shop_id) AS k
      FROM ranked WHERE better = 0 OR den = 0)
WHERE k = 1
