-- Coordinate 1-NN, brute force: every kept query line against every labelled row.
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
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d2, scan_id) AS n FROM dist)
  WHERE n <= 1
), votes AS (
  SELECT row_id, shop_id, count(*) AS votes FROM nbrs GROUP BY row_id, shop_id
), ids AS (SELECT DISTINCT row_id FROM evaluation_public)
SELECT i.row_id, v.shop_id, CAST(coalesce(v.votes, 0) AS BIGINT) AS score
FROM ids i LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, shop_id) AS k
                 FROM votes) WHERE k = 1) v ON v.row_id = i.row_id
