"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("user_shop_behavior", "evaluation_public", "shop_info")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(value):
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, float):
        return ("f", float(f"{value:.6g}"))
    if isinstance(value, tuple):
        return ("t", tuple(_sort_key(v) for v in value))
    return ("v", repr(value))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got_rows, want_rows, rel: float = 1e-9) -> None:
    got = sorted((_plain(r) for r in got_rows), key=_sort_key)
    want = sorted((_plain(r) for r in want_rows), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not diff, diff[:5]


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    assert_rows_equal(df.collect(), expected, rel)
