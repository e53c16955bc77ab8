-- Distinct access points of every labelled row, repeats of rows kept.
SELECT scan_id, shop_id, aps, CAST(len(aps) AS BIGINT) AS n_aps
FROM (
  SELECT scan_id, shop_id,
         coalesce(list_sort(list_distinct(list_filter(list_transform(
           list_filter(string_split(wifi_infos, ';'), lambda x: x <> ''),
           lambda x: string_split(x, '|')[1]), lambda b: b <> ''))), []::VARCHAR[]) AS aps
  FROM user_shop_behavior
)
