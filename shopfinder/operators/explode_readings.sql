-- Every reading of both scan tables, repeats kept.
SELECT source, id, shop_id, pos, bssid, rssi, connected FROM readings
