"""Personal data against Python's regexes, and words that reveal it.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from shopfinder.llm.disclosure import personal_data_report, personal_spans, sanitise, with_personal_data
from tests.llm.rows import documents

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_matches_equal_plain_regexes(spark):
    rng = random.Random(2)
    parts = ["a.b@c.de", "@", ".", "x_y@z", "+1 (222) 555-0100", "4111 1111 1111 1111", "10.0.0.1", "256.1.1.1",
             "001.2.3.4.5.6", "é😀", " ", "-", "+", "7", "4111-1111-1111-1112", "a@b.c_d@e.f", "(", "99"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)),
             "1" * 20_000, "a." * 10_000, "a@b.c " * 300]
    for row in with_personal_data(documents(spark, texts, extra="_email")).collect():
        want = [(k, m.start(), m.end(), m[0]) for k, p in PLAIN.items()
                for m in re.finditer(p, row["text"] or "") if _valid(k, m[0])]
        assert [tuple(s) for s in row["_spans"]] == want, row["text"][:200]


def test_revealing_words_are_replaced(spark):
    rng = random.Random(1)
    words = [a + b for a in ("nor", "sou", "riv", "sto", "gre") for b in ("th", "er", "ne", "en", "ly")]
    filler = lambda: " ".join(rng.choice(words) for _ in range(6))
    texts = [f"{filler()} zephyrine {filler()} jo@made.example {filler()}" for _ in range(6)]
    texts += [f"{filler()} Zephyrine {filler()}", *(filler() for _ in range(200)), None, "", texts[0]]
    frame = documents(spark, texts, extra="lang2")
    rows = {r["doc_id"]: r for r in sanitise(frame).collect()}
    assert len(rows) == len(texts) and set(rows[1].asDict()) == set(frame.columns)
    assert "jo@" not in rows[1]["text"] and "[EMAIL]" in rows[1]["text"]
    assert all("zephyrine" not in (r["text"] or "").lower() for r in rows.values())
    assert [rows[i]["text"] for i in range(8, 208)] == texts[7:207]
    assert rows[208]["text"] is None and rows[209]["text"] == ""


def test_names_far_away_and_at_the_ends(spark):
    rng = random.Random(3)
    words = [a + b for a in ("nor", "sou", "riv", "sto", "gre") for b in ("th", "er", "ne", "en", "ly")]
    filler = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [f"Zephyrine {filler(60)} jo@made.example" for _ in range(4)]
    texts += [f"Quillon al@made.example {name}" for name in ("north", "south", "river", "stone")]
    texts += [filler(18) for _ in range(200)]
    rows = {r["doc_id"]: r["text"] for r in sanitise(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(1, 5)] == [
        t.replace("Zephyrine", "").replace("jo@made.example", "[EMAIL]") for t in texts[:4]]
    assert [rows[i] for i in range(5, 9)] == [
        t.replace("Quillon", "").replace("al@made.example", "[EMAIL]") for t in texts[4:8]]
    assert [rows[i] for i in range(9, 209)] == texts[8:]


def test_a_name_beside_several_entities(spark):
    rng = random.Random(6)
    words = [a + b for a in ("nor", "sou", "riv", "sto", "gre") for b in ("th", "er", "ne", "en", "ly")]
    filler = lambda: " ".join(rng.choice(words) for _ in range(18))
    footer = "Zephyrine jo@made.example +1 222 555 0100 10.0.0.1"
    texts = [f"{filler()} {footer}" for _ in range(20)] + [filler() for _ in range(180)]
    rows = {r["doc_id"]: r["text"] for r in sanitise(documents(spark, texts)).collect()}
    assert not any("Zephyrine" in t for t in rows.values())
    assert [rows[i] for i in range(21, 201)] == texts[20:]


def _spans(text):
    return [(k, m.start(), m.end(), m[0]) for k, p in PLAIN.items()
            for m in re.finditer(p, text) if _valid(k, m[0])]


def plain_disclosure(texts):
    """``(doc, start, end, disclosure)`` of revealing words, from counts over all texts."""
    holding, meeting, together = defaultdict(set), defaultdict(set), defaultdict(set)
    for doc, text in enumerate(texts, 1):
        spans, rest = _spans(text), list(text)
        for _, start, end, _ in spans:
            rest[start:end] = " " * (end - start)
        for word in re.findall(r"[^\W_]+", text.lower()):
            holding[word].add(doc)
        for kind, _, _, value in spans:
            entity = kind, re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value.lower()
            meeting[entity].add(doc)
            for word in re.findall(r"[^\W_]+", "".join(rest).lower()):
                together[word, entity].add(doc)
    best = defaultdict(float)
    for (word, entity), docs in together.items():
        share = len(meeting[entity]) / len(texts)
        if len({texts[d - 1] for d in docs}) >= 3 and share < 1:
            best[word] = max(best[word], 1 - math.log(len(docs) / len(holding[word])) / math.log(share))
    return [(doc, m.start(), m.end(), best[m[0].lower()]) for doc, text in enumerate(texts, 1)
            for m in re.finditer(r"[^\W_]+", text) if best[m[0].lower()] >= 0.8]


def test_disclosure_equals_plain_counts(spark):
    rng = random.Random(8)
    words = [a + b for a in ("nor", "sou", "riv", "sto", "gre") for b in ("th", "er", "ne", "en", "ly")]
    people = [("Li", "li@made.example"), ("Zephyrine", "+1 222 555 0100"), ("Bo", "bo@made.example 10.0.0.1"),
              ("X", "x1@made.example"), ("Quillon", "q@made.example, r@made.example, s@made.example")]
    texts = []
    for _ in range(300):
        text = rng.choices(words, k=rng.randint(3, 40))
        if rng.random() < 0.25:
            name, contact = rng.choice(people)
            text.insert(rng.randint(0, len(text)), contact)
            text.insert(rng.randint(0, len(text)), name if rng.random() < 0.95 else "someone")
        elif rng.random() < 0.02:
            text.append(rng.choice(people)[0])
        texts.append(" ".join(text))
    texts += [texts[0], "north " * 3_000 + "Li li@made.example 10.0.0.1 Bo"]
    got = [(r["doc_id"], t["start"], t["end"], t["disclosure"])
           for r in personal_spans(documents(spark, texts)).collect() for t in r["_terms"] or ()]
    want = plain_disclosure(texts)
    assert {texts[d - 1][a:b] for d, a, b, _ in want} >= {"Li", "Zephyrine", "Bo", "X", "Quillon"}
    assert [g[:3] for g in sorted(got)] == [w[:3] for w in want]
    assert all(math.isclose(g[3], w[3], abs_tol=1e-9) for g, w in zip(sorted(got), want))


def test_report_lists_the_places_it_sums_up(spark, odd_dir):
    import hashlib
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = personal_data_report(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = _spans(texts[row["doc_id"]])
        places = ",".join(f"{k}:{a}:{b}" for k, a, b, _ in spans)
        assert row["base_sha256"] == hashlib.sha256(places.encode()).hexdigest()
        assert row["spans"].startswith(places)
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in spans) for k in PLAIN]


def test_columns_of_the_same_names_stay(spark):
    frame = documents(spark, ["a jo@made.example", None, ""]).selectExpr(
        "*", "1 as _doc", "2 as _text", "3 as _CUTS", "'e' as email")
    rows = sanitise(frame).orderBy("doc_id").collect()
    assert rows[0].asDict() == {"doc_id": 1, "text": "a [EMAIL]", "lang": "en", "source": "src0", "n_chars": 17,
                                "_doc": 1, "_text": 2, "_CUTS": 3, "email": "e"}
    assert [r["text"] for r in rows[1:]] == [None, ""]


def test_no_documents(spark):
    assert personal_spans(documents(spark, [])).collect() == []
    assert sanitise(documents(spark, [])).collect() == []
