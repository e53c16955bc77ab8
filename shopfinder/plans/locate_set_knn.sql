-- Set-distance 3-NN vote, brute force: every kept query line against every labelled row.
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY wifi_infos NULLS FIRST,
             longitude NULLS FIRST, latitude NULLS FIRST, user_id NULLS FIRST,
             mall_id NULLS FIRST, time_stamp NULLS FIRST) AS k
    FROM evaluation_public) WHERE k = 1
), qa AS (
  SELECT row_id,
         coalesce(list_distinct(list_transform(list_filter(list_transform(
           list_filter(string_split(wifi_infos, ';'), lambda x: x <> ''),
           lambda x: string_split(x, '|')), lambda f: f[1] <> ''), lambda f: f[1])), []) AS aps
  FROM lines
), ta AS (
  SELECT scan_id, shop_id,
         coalesce(list_distinct(list_transform(list_filter(list_transform(
           list_filter(string_split(wifi_infos, ';'), lambda x: x <> ''),
           lambda x: string_split(x, '|')), lambda f: f[1] <> ''), lambda f: f[1])), []) AS aps
  FROM user_shop_behavior
), dist AS (
  SELECT q.row_id, t.scan_id, t.shop_id,
         len(q.aps) + len(t.aps) - 2 * len(list_intersect(q.aps, t.aps)) AS distance
  FROM qa q CROSS JOIN ta t
), nbrs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance, scan_id) AS n
                 FROM dist) WHERE n <= 3
), votes AS (
  SELECT row_id, shop_id, count(*) AS votes FROM nbrs GROUP BY row_id, shop_id
), ids AS (SELECT DISTINCT row_id FROM evaluation_public)
SELECT i.row_id, v.shop_id, CAST(coalesce(v.votes, 0) AS BIGINT) AS score
FROM ids i LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, shop_id) AS k
                 FROM votes) WHERE k = 1) v ON v.row_id = i.row_id
