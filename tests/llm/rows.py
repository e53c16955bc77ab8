"""Small tables of documents that the tests build."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra: str = ""):
    """Documents numbered from 1; a ``(doc_id, text)`` pair keeps its own number.

    ``extra`` names a further column, to see that it does no harm.
    """
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
    rows = [(i, t, "en", "src0", len(t or "")) + (("x",) if extra else ()) for i, t in rows]
    return spark.createDataFrame(rows, SCHEMA + (f", `{extra}` string" if extra else ""))
