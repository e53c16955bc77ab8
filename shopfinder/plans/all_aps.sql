-- Every distinct access point and the scan tables it was heard in.
SELECT bssid, bool_or(source = 'train') AS in_train, bool_or(source = 'query') AS in_query
FROM readings GROUP BY bssid
