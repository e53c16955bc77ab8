"""Personal data and the words that give it away, found and removed with DataFrame functions.

E-mail addresses, IP addresses, card and phone numbers are matched by pattern.  A word in
the same text may reveal such an entity as well.  Over the whole corpus, a word's disclosure is the share of the
entity's information that the word carries: their pointwise mutual information over the
entity's own information, so 1 says that the word never occurs without the entity.  Words above a
threshold are replaced wherever they occur, and those that reveal an entity nearly fully are
removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import filter_words, read_table, slot_of, spare_name, stored

#: A match starts where the last one ended or at the start of a run, which is where the leftmost
#: match must start; so a long run of letters or digits is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Different texts in which word and entity must meet; copies of a text count once here.
LEAST_TEXTS = 3
#: Disclosure from which a word is generalised, and from which it is removed.
GENERALISED = 0.8
REMOVED = 0.95
NOT_WORD = r"[^\p{L}\p{N}]"
#: Slots of the filter that picks out candidate words in the texts.
WORD_SLOTS = 1 << 17
#: Words of a text that are looked up side by side.
PART_WORDS = 1000
#: Tasks over which the places of one word are spread.
WORD_SHARES = 16

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """True if a string of digits passes the Luhn check."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(number), at, F.lit(1)).cast("int") * (2 - at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        plain = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(plain, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    digits = _digits(value)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)


def _located(kind: str, text: Column, hits: Column) -> Column:
    """Spans of a pattern's matches: the pieces between them give their places."""
    pieces = F.split(text, PATTERNS[kind], -1)
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                        pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(pieces, F.lit(1), F.size(hits)), hits,
                       lambda piece, hit: F.struct(piece.alias("piece"), hit.alias("hit")))
    spans = F.aggregate(pairs, start, add)["spans"]
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def with_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``_spans``: kind, start, end and value of each match, by kind and then by start.

    Places count characters from 0; the end is the first one after.  A null text has none.
    """
    known = F.coalesce(F.col(text), F.lit(""))
    hits = {"email": known.contains("@")}
    for kind in ("ip", "card", "phone"):
        hits[kind] = known.rlike("[0-9]")
    none = F.expr("cast(array() as array<string>)")
    found = documents.withColumns({
        f"_{kind}": F.when(worth, F.regexp_extract_all(known, F.lit(PATTERNS[kind]), 0))
        .otherwise(none) for kind, worth in hits.items()})
    located = [F.when(F.size(f"_{kind}") > 0, _located(kind, known, F.col(f"_{kind}")))
               .otherwise(F.expr(f"cast(array() as array<{SPAN}>)")) for kind in PATTERNS]
    return found.withColumn("_spans", F.concat(*located)).drop(*(f"_{kind}" for kind in PATTERNS))


def _document_key(text: str = "text") -> list[Column]:
    """What a row is found again by: equal rows share their spans."""
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_doc"),
            F.xxhash64(text).alias("_text")]


def _rewritten(text: Column, cuts: Column) -> Column:
    """The text with every cut, a struct of start, end and ``by`` in order of place, replaced.

    Where cuts overlap, the first one stands and the others only lengthen it.
    """

    def write(state: Column, cut: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, cut["start"] - state["at"])
        new = F.array(F.when(cut["start"] >= state["at"], F.concat(kept, cut["by"])).otherwise(""))
        return F.struct(F.greatest(state["at"], cut["end"]).alias("at"),
                        F.concat(state["parts"], new).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    return F.aggregate(cuts, start, write, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))


def revealing_pairs(documents: DataFrame, total: int) -> DataFrame:
    """``(entity, word, together, entity_share)`` of words that may reveal an entity.

    ``documents`` has ``doc_id``, ``text`` and ``_spans``; ``total`` is their number.  ``together``
    counts documents that hold both, the word outside of personal data.  A word
    is in no fewer documents than those where it meets any entity, which bounds how telling it can
    be, so many common words are ruled out here without counting them in all texts.  Entities that
    occur in exactly the same texts, as in copied lists of contacts, are told by the same words, so
    one of them stands for all.
    """
    def named(span: Column) -> Column:
        value = F.when(span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(
            F.lower(span["value"]))
        return F.concat_ws(":", span["kind"], value)

    gaps = F.array_sort(F.transform("_spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(" ").alias("by"))))
    words = F.filter(F.split(_rewritten(F.col("text"), gaps), NOT_WORD),
                     lambda w: w != "")
    holding = stored(documents.where(F.size("_spans") > 0).select(
        *_document_key(), F.array_distinct(F.transform("_spans", named)).alias("entities"),
        F.array_distinct(F.transform(words, F.lower)).alias("words")), "texts-with-entities")
    copies = holding.groupBy("_text").agg(F.count(F.lit(1)).alias("n"))
    entities = holding.select("_text", F.explode("entities").alias("entity")).distinct().join(copies, "_text")
    words = holding.select("_text", F.explode("words").alias("word")).distinct().join(copies, "_text")
    hashed = F.xxhash64("_text").cast("decimal(20,0)")
    shares = (entities.groupBy("entity")
              .agg((F.sum("n") / F.lit(max(1, total))).alias("entity_share"), F.count(F.lit(1)).alias("texts"),
                   F.sum(hashed).alias("same"))
              .where(F.col("texts") >= LEAST_TEXTS)
              .groupBy("texts", "same", "entity_share").agg(F.min("entity").alias("entity"))
              .select("entity", "entity_share"))
    pairs = (words.join(entities.drop("n").join(shares.select("entity"), "entity"), "_text")
             .groupBy("entity", "word")
             .agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("texts"))
             .where(F.col("texts") >= LEAST_TEXTS))
    met = words.groupBy("word").agg(F.sum("n").alias("met"))
    return (pairs.join(met, "word").join(shares, "entity")
            .where(_disclosure(F.col("together") / F.col("met"), F.col("entity_share")) >= GENERALISED)
            .select("entity", "word", "together", "entity_share"))


def _disclosure(given_word: Column, share: Column) -> Column:
    """Mutual information of word and entity over the entity's information."""
    return F.when(share >= 1, 0.0).otherwise(
        1 + F.log(F.least(given_word, F.lit(1.0))) / -F.log(share))


def _length_of_first(words: str, count: str) -> Column:
    """Characters of the first words of an array and of the single characters behind them."""
    return F.when(F.col(count) == 0, 0).otherwise(
        F.length(F.array_join(F.slice(words, F.lit(1), F.col(count)), " ")) + 1)


def _listed(words: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every word of ``words`` in lower case, and for few others."""
    hashed = F.xxhash64("word")
    slots = words.select(F.explode(F.array(
        slot_of(hashed, WORD_SLOTS), slot_of(F.shiftright(hashed, 24), WORD_SLOTS))).alias("slot"))
    bits = b"".join(w.to_bytes(8, "little", signed=True)
                    for w in filter_words(slots, "slot", WORD_SLOTS))
    # A byte per slot, which is read in constant time however long the literal is.
    table = F.lit(bytearray(bits[i >> 3] >> (i & 7) & 1 for i in range(WORD_SLOTS)))

    def test(word: Column) -> Column:
        hashed = F.xxhash64(word)
        one, two = (F.substring(table, (slot_of(h, WORD_SLOTS) + 1).cast("int"), F.lit(1))
                    for h in (hashed, F.shiftright(hashed, 24)))
        return (word != "") & (one == F.lit(b"\1")) & (two == F.lit(b"\1"))

    return test


def telling_words(documents: DataFrame) -> DataFrame:
    """``(word, disclosure)`` of words that reveal an entity, by their counts over all texts."""
    pairs = stored(revealing_pairs(documents, documents.count()), "revealing-pairs")
    words = F.split(F.coalesce(F.col("text"), F.lit("")), NOT_WORD, -1)
    texts = (documents.select(F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"))
             .where(_listed(pairs)(F.col("word"))).groupBy("word").agg(F.count(F.lit(1)).alias("texts")))
    return (pairs.join(texts, "word")
            .groupBy("word").agg(F.max(_disclosure(F.col("together") / F.col("texts"),
                                                   F.col("entity_share"))).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISED))


def revealing_words(documents: DataFrame) -> DataFrame:
    """``(_doc, _text, start, end, disclosure)`` of every revealing word in every text.

    ``documents`` has ``doc_id``, ``text`` and ``_spans``.
    """
    telling = stored(telling_words(documents), "telling-words")
    # Words become rows here, as Spark compiles filters on rows but not functions within arrays.
    split = documents.select(*_document_key(), F.split(
        F.coalesce(F.col("text"), F.lit("")), NOT_WORD, -1).alias("words"))
    parts = split.select("*", F.explode(F.sequence(
        F.lit(0), F.size("words") - 1, F.lit(PART_WORDS))).alias("first")).select(
        "_doc", "_text", _length_of_first("words", "first").alias("before"),
        F.slice("words", F.col("first") + 1, F.lit(PART_WORDS)).alias("words"))
    hits = parts.select("*", F.posexplode("words").alias("place", "word")).where(
        _listed(telling)(F.lower("word")))
    start = F.col("before") + _length_of_first("words", "place")
    found = hits.select("_doc", "_text", F.lower("word").alias("word"), start.alias("start"),
                        (start + F.length("word")).alias("end"))
    # A word that most texts hold is met in several tasks.
    spread = telling.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(WORD_SHARES - 1))))
    return (found.withColumn("share", F.pmod(F.xxhash64("_text", "start"), F.lit(WORD_SHARES)).cast("int"))
            .join(spread, ["word", "share"]).select("_doc", "_text", "start", "end", "disclosure").distinct())


def personal_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, _doc, _text, _spans, _terms)``: matches and revealing words of every document.

    Reads ``doc_id`` and ``text`` alone.  ``_terms`` is sorted by place and null without any.
    """
    documents = documents.select("doc_id", "text")
    found = with_personal_data(documents)
    spans = stored(found.select("doc_id", *_document_key(), "_spans"), "personal-data")
    terms = (revealing_words(found).groupBy("_doc", "_text")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosure"))).alias("_terms")))
    return spans.join(terms, ["_doc", "_text"], "left")


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with personal data and revealing words replaced in ``text``.

    Matches become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, revealing words ``[WORD]`` or,
    if they reveal an entity nearly fully, nothing.  Where spans overlap, the first one stands and
    the others only lengthen it.  All other columns, null texts and repeated rows stay.
    """
    spans = personal_spans(documents).where(
        (F.size("_spans") > 0) | F.col("_terms").isNotNull()).dropDuplicates(["_doc", "_text"])
    replaced = F.transform("_spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("by")))
    terms = F.transform(F.coalesce("_terms", F.expr(
        "cast(array() as array<struct<start:int,end:int,disclosure:double>>)")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["disclosure"] >= REMOVED, "").otherwise("[WORD]").alias("by")))
    cuts = spans.select("_doc", "_text", F.array_sort(F.concat(replaced, terms)).alias("_cuts"))

    doc, text, by = (spare_name(documents, name) for name in ("_doc", "_text", "_cuts"))
    cuts = cuts.toDF(doc, text, by)
    return (documents.withColumns(dict(zip((doc, text), _document_key()))).join(cuts, [doc, text], "left")
            .withColumn("text", F.when(F.col(by).isNull(), F.col("text")).otherwise(
                _rewritten(F.col("text"), F.col(by))))
            .drop(doc, text, by).select(*documents.columns))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in every document."""
    found = personal_spans(read_table(spark, data_dir, "documents"))

    def text_of(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    base = text_of(F.col("_spans"))
    terms = F.transform("_terms", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"]))
    kinds = F.col("_spans")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, F.coalesce(terms, F.expr(
                            "cast(array() as array<string>)"))), ",").alias("spans"))
