"""Column expressions that read the ``bssid|rssi|connected;...`` Wi-Fi text.

Everything here is a built-in Spark expression, so parsing stays inside whole-stage
codegen and never leaves the JVM.  Rules:

* the text is cut at ``;`` and empty pieces are dropped;
* a piece is cut at ``|``; the first field is the bssid exactly as written (no trimming);
  pieces whose first field is empty are dropped;
* the second field is the signal when it is an optional ``-`` followed by digits, else null;
* the third field marks the connected network only when it is exactly ``true``;
* ``pos`` numbers the kept pieces of a scan from 0 in text order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern a signal field must match to be read as a number.
RSSI_PATTERN = r"\A-?[0-9]+\z"


def _fields(wifi: Column) -> Column:
    """Array of pieces, each piece split into its ``|`` fields; bad pieces removed."""
    pieces = F.filter(F.split(wifi, ";"), lambda p: p != F.lit(""))
    fields = F.transform(pieces, lambda p: F.split(p, r"\|"))
    return F.filter(fields, lambda f: F.get(f, 0) != F.lit(""))


def rssi_value(field: Column) -> Column:
    """Signal text to double, null unless it is an optional minus sign and digits."""
    return F.when(F.regexp_like(field, F.lit(RSSI_PATTERN)), field.cast("double"))


def parse_readings(wifi: Column) -> Column:
    """``array<struct<pos,bssid,rssi,connected>>`` of one scan; empty for null or empty text."""
    kept = _fields(wifi)
    parsed = F.transform(
        kept,
        lambda f, i: F.struct(
            i.cast("int").alias("pos"),
            F.get(f, 0).alias("bssid"),
            rssi_value(F.get(f, 1)).alias("rssi"),
            F.coalesce(F.get(f, 2) == F.lit("true"), F.lit(False)).alias("connected"),
        ),
    )
    return F.coalesce(parsed, F.array().cast(
        "array<struct<pos:int,bssid:string,rssi:double,connected:boolean>>"))


def distinct_bssids(wifi: Column) -> Column:
    """Sorted distinct bssids of one scan (binary string order); empty when none."""
    return F.array_sort(F.array_distinct(F.transform(parse_readings(wifi), lambda r: r["bssid"])))
