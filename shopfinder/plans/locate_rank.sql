-- Literal signal-rank locator, brute force: every query AP list against every shop list.
WITH r AS (SELECT * FROM readings WHERE rssi IS NOT NULL),
shop_list AS (
  SELECT shop_id, bssid,
         row_number() OVER (PARTITION BY shop_id ORDER BY avg(rssi), bssid) AS rank
  FROM r WHERE source = 'train' GROUP BY shop_id, bssid
), shops AS (SELECT DISTINCT shop_id FROM shop_list),
q_list AS (
  SELECT id AS row_id, bssid, row_number() OVER (PARTITION BY id ORDER BY sum(rssi), bssid) AS qpos
  FROM r WHERE source = 'query' GROUP BY id, bssid
), ids AS (SELECT DISTINCT row_id FROM evaluation_public),
walk AS (
  SELECT q.row_id, s.shop_id, q.qpos, s.rank,
         count(*) OVER (PARTITION BY q.row_id, s.shop_id ORDER BY q.qpos) AS h
  FROM q_list q JOIN shop_list s ON s.bssid = q.bssid
), scored AS (
  SELECT i.row_id, sh.shop_id,
         coalesce((SELECT sum(w.h // w.rank) FROM walk w
                    WHERE w.row_id = i.row_id AND w.shop_id = sh.shop_id), 0) AS score
  FROM ids i CROSS JOIN shops sh
)
SELECT row_id, shop_id, CAST(score AS BIGINT) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, shop_id) AS k FROM scored)
WHERE k = 1
