"""Signal maps and dense per-mall vectors against a plain Python reading of the same text."""

from __future__ import annotations

import re
from shopfinder.plans import catalog
from shopfinder.sources.scans import load_tables


def _last_signals(wifi):
    """Map of bssid to the signal of its last reading, read the slow and obvious way."""
    out = {}
    for piece in (wifi or "").split(";"):
        if not piece:
            continue
        fields = piece.split("|")
        if not fields[0]:
            continue
        rssi = fields[1] if len(fields) > 1 else None
        out[fields[0]] = float(rssi) if rssi is not None and re.fullmatch(r"-?[0-9]+", rssi) \
            else None
    return out


def test_signal_maps_keep_last_reading(spark, odd_dir):
    behavior, _, _ = load_tables(spark, odd_dir)
    texts = {r["scan_id"]: r["wifi_infos"] for r in behavior.collect()}
    got = catalog.signal_maps(spark, odd_dir).where("source = 'train'").collect()
    assert len(got) == behavior.count()
    for row in got:
        assert dict(row["signals"]) == _last_signals(texts[row["id"]])
