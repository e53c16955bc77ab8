-- Distinct access points of each row_id, its lines pooled; empty when it has none.
WITH s AS (
  SELECT id AS row_id, list_sort(list_distinct(list(bssid))) AS aps
  FROM readings WHERE source = 'query' GROUP BY id
)
SELECT i.row_id, coalesce(s.aps, []::VARCHAR[]) AS aps, CAST(len(coalesce(s.aps, [])) AS BIGINT) AS n_aps
FROM (SELECT DISTINCT row_id FROM evaluation_public) i LEFT JOIN s USING (row_id)
