-- Inverse-distance-weighted 20-NN vote on coordinates, brute force.
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY wifi_infos NULLS FIRST,
             longitude NULLS FIRST, latitude NULLS FIRST, user_id NULLS FIRST,
             mall_id NULLS FIRST, time_stamp NULLS FIRST) AS k
    FROM evaluation_public) WHERE k = 1
), cand AS (
  SELECT scan_id, shop_id, longitude AS x, latitude AS y FROM user_shop_behavior
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL
), dist AS (
  SELECT l.row_id, c.scan_id, c.shop_id,
         (c.x - l.longitude) * (c.x - l.longitude) + (c.y - l.latitude) * (c.y - l.latitude) AS d2
  FROM lines l CROSS JOIN cand c
  WHERE l.longitude IS NOT NULL AND l.latitude IS NOT NULL
), nbrs AS (
  SELECT *, min(d2) OVER (PARTITION BY row_id) AS dmin
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d2, scan_id) AS n FROM dist)
  WHERE n <= 20
), votes AS (
  SELECT row_id, shop_id,
         sum(CASE WHEN dmin = 0 THEN CASE WHEN d2 = 0 THEN 1.0 END ELSE 1.0 / sqrt(d2) END) AS total
  FROM nbrs GROUP BY row_id, shop_id
), tops AS (
  SELECT *, max(total) OVER (PARTITION BY row_id) AS top FROM votes WHERE total IS NOT NULL
), ids AS (SELECT DISTINCT row_id FROM evaluation_public)
SELECT i.row_id, v.shop_id, v.total AS score
FROM ids i LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY shop_id) AS k
                 FROM tops WHERE abs(top - total) <= 1e-9 * greatest(abs(top), abs(total)))
  WHERE k = 1) v ON v.row_id = i.row_id
