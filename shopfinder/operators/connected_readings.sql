-- Readings whose flag is exactly 'true'.
SELECT source, id, shop_id, pos, bssid, rssi, connected FROM readings WHERE connected
