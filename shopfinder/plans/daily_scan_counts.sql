-- Labelled scans and queries per mall and stamped calendar day; unparsable stamps form the null day.
WITH stamped AS (
  SELECT s.mall_id, b.time_stamp, 1 AS s, 0 AS q
  FROM user_shop_behavior b LEFT JOIN shop_info s ON s.shop_id = b.shop_id
  UNION ALL
  SELECT mall_id, time_stamp, 0 AS s, 1 AS q FROM evaluation_public
), dated AS (
  SELECT mall_id, s, q,
         CASE WHEN regexp_full_match(time_stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
              THEN CAST(try_strptime(time_stamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS DATE) END AS day
  FROM stamped
)
SELECT mall_id, day, CAST(sum(s) AS BIGINT) AS n_scans, CAST(sum(q) AS BIGINT) AS n_queries
FROM dated GROUP BY mall_id, day
