"""Plain SQL (DuckDB dialect) that states what some queries return, for checking them.

Each ``.sql`` file lies beside the code of the query it describes and reads the raw tables
under their own names.  A statement may use the relation ``readings``, the long readings
table defined once in ``operators/readings.sql``; :func:`statement` adds that definition.
These statements are plain all-pairs or brute-force formulations, kept as independent
checks of the Spark plans.
"""

from __future__ import annotations

import os
import re

_ROOT = os.path.dirname(__file__)


def _read(relative: str) -> str:
    with open(os.path.join(_ROOT, relative), encoding="utf-8") as fh:
        lines = [ln for ln in fh.read().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(relative: str) -> str:
    """Complete DuckDB statement of a ``.sql`` file, with ``readings`` defined if used."""
    body = _read(relative)
    if not re.search(r"\breadings\b", body):
        return body
    prefix = f"readings AS (\n{_read('operators/readings.sql')}\n)"
    if re.match(r"(?is)^with\s", body):
        return "WITH " + prefix + ",\n" + re.sub(r"(?is)^with\s", "", body, count=1)
    return "WITH " + prefix + "\n" + body
