-- Long readings table of both scan tables in DuckDB: one row per kept Wi-Fi piece.
SELECT source, id, shop_id, CAST(i - 1 AS INTEGER) AS pos, fl[i][1] AS bssid,
       CASE WHEN regexp_full_match(fl[i][2], '-?[0-9]+') THEN CAST(fl[i][2] AS DOUBLE) END AS rssi,
       coalesce(fl[i][3] = 'true', false) AS connected
FROM (
  SELECT source, id, shop_id, fl, unnest(generate_series(1, len(fl))) AS i
  FROM (
    SELECT source, id, shop_id,
           list_filter(list_transform(list_filter(string_split(wifi_infos, ';'), lambda x: x <> ''),
                                      lambda x: string_split(x, '|')), lambda f: f[1] <> '') AS fl
    FROM (
      SELECT 'train' AS source, scan_id AS id, shop_id, wifi_infos FROM user_shop_behavior
      UNION ALL
      SELECT 'query' AS source, row_id AS id, CAST(NULL AS VARCHAR) AS shop_id, wifi_infos
      FROM evaluation_public
    )
  )
  WHERE len(fl) > 0
)
