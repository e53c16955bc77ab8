-- Query row_ids none of whose lines has a connected reading.
SELECT DISTINCT row_id FROM evaluation_public
WHERE row_id NOT IN (SELECT id FROM readings WHERE source = 'query' AND connected)
