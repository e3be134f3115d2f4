"""Personal data: direct identifiers by pattern, revealing terms by information theory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import blocks
from tidemark.llm.spans import ARROW_SPANS, SPANS, Span, in_code_points, ordered
from tidemark.llm.tables import broadcast_if_small, text_key, written

BASE_KINDS = ("email", "ip", "card", "phone")
#: What a span becomes: identifiers and very revealing terms go, others are named by their type.
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "removed": "", "general": "[TERM]"}
KINDS = tuple(MASKS)

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = bytes(i for i in range(256) if not 48 <= i <= 57)
_WORD = re.compile(r"[^\W\d_]{3,}")


def luhn_fits(digits: bytes) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d -= 48
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: bytes) -> Iterator[Span]:
    free, at = 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield Span("email", start, domain.end())
            free = domain.end()
        at = text.find(b"@", max(at + 1, free))


def find_identifiers(text: bytes) -> list[Span]:
    """Byte spans of e-mail addresses, IPv4 addresses, card numbers and phone numbers."""
    found = list(_emails(text))
    digits = len(text.translate(None, _NOT_DIGITS))
    if digits >= 4:
        found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip(b"0")) < 4 and int(p[-4:]) < 256 for p in m[0].split(b"."))]
    if digits >= 14:
        for m in _CARD.finditer(text):
            number = m[0].translate(None, b" -")
            if 14 <= len(number) <= 19 and luhn_fits(number):
                found.append(Span("card", *m.span()))
    if digits >= 10 and b"+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(m[0].translate(None, _NOT_DIGITS)) <= 15]
    return ordered(found, KINDS)


def _near(text: str, spans: list[Span], window: int) -> Iterator[tuple[str, list[str]]]:
    """Each identifier with the words, lower-cased, up to ``window`` characters away and outside any identifier."""
    for s in spans:
        low, high = max(0, s.start - window), min(len(text), s.end + window)
        words = []
        for m in _WORD.finditer(text, low, high):
            whole = (m.start() > low or low == 0) and (m.end() < high or high == len(text))
            if whole and not any(m.start() < o.end and o.start < m.end() for o in spans):
                words.append(m[0].lower())
        yield text[s.start : s.end].lower(), words


_SEEN = "struct<spans:" + SPANS + ",near:array<struct<entity:string,words:array<string>>>>"
_ARROW_SEEN = pa.struct([
    ("spans", ARROW_SPANS), ("near", pa.list_(pa.struct([("entity", pa.string()), ("words", pa.list_(pa.string()))])))
])


def _seen(text: Column, window: int) -> Column:
    @F.arrow_udf(_SEEN)
    def seen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[part] for batch in batches for part in blocks(batch)):
            rows = []
            for value in texts:
                raw = value.as_py() or b""
                spans = in_code_points(raw, find_identifiers(raw))
                near = _near(raw.decode("utf-8", "replace"), spans, window) if spans else ()
                rows.append({"spans": [s._asdict() for s in spans], "near": [{"entity": e, "words": w} for e, w in near]})
            yield pa.array(rows, _ARROW_SEEN)

    return seen(F.encode(text, "UTF-8"))


def _terms(text: Column) -> Column:
    """The different words of a text as ``_WORD`` finds them, lower-cased."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nl}\p{No}]{3,}"), F.lit(0)))
    return F.array_distinct(F.transform(words, F.lower))


def _places(text: Column, terms: Column) -> Column:
    """Where each text holds its terms, outside any identifier."""

    @F.arrow_udf(SPANS)
    def places(texts: pa.Array, terms: pa.Array) -> pa.Array:
        rows = []
        for value, kinds in zip(texts.to_pylist(), terms.to_pylist(), strict=True):
            taken = in_code_points(value.encode(), find_identifiers(value.encode()))
            kind_of = {k["term"]: k["kind"] for k in kinds}
            found = [Span(kind_of[w], *m.span()) for m in _WORD.finditer(value) if (w := m[0].lower()) in kind_of]
            rows.append([s._asdict() for s in found if not any(s.start < o.end and o.start < s.end for o in taken)])
        return pa.array(rows, ARROW_SPANS)

    return places(text, terms)


def _marked_terms(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """``(doc_id, key, more)``: every place of the ``(term, kind)`` of ``revealing``, once for each different row."""
    revealing = broadcast_if_small(written(revealing, "revealing-terms"))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"), "text")
    held = (
        rows.select("doc_id", "key", F.explode(_terms(F.col("text"))).alias("term")).join(revealing, "term")
        .groupBy("doc_id", "key").agg(F.collect_set(F.struct("term", "kind")).alias("terms"))
    )
    held = broadcast_if_small(written(held, "texts-with-terms"), 100_000).alias("h")
    same = F.col("r.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("r.key") == F.col("h.key"))
    places = rows.alias("r").join(held, same).select("r.doc_id", "r.key", _places(F.col("r.text"), F.col("h.terms")).alias("more"))
    return places.dropDuplicates(["doc_id", "key"])


def personal_data(
    docs: DataFrame, window: int = 60, doubt: float = 0.1, general: float = 0.8, removed: float = 0.95
) -> DataFrame:
    """Finds personal data in every text: ``(doc_id, key, spans)``, one row per row.

    ``spans`` holds kind, start and end in code points, by start. Identifiers
    are found by pattern. A word that the corpus shows to disclose an identifier
    is a further span wherever any text holds it. This is judged by the words up
    to ``window`` characters from identifiers: with N documents, of which n(t)
    hold the term, n(e) an identifier and n(t, e) both close together, the
    pointwise mutual information log(N n(t, e) / (n(t) n(e))) is divided by all
    there is to know, log(N / n(e)). A term's disclosure is the mean of this over
    all identifiers near it, weighted by n(t, e), so rare identifiers count
    together, and a word that stands beside very many (as "fax") tells little of
    any. From ``general`` on a term is ``general`` (to be named by its type), from
    ``removed`` on ``removed``.

    In a single document every rare word would disclose all. The mean is
    therefore multiplied by 1 - ``doubt`` ** (k - 1), where k counts the term's
    different surroundings near identifiers; copies of one text count once.
    A null text has no spans. ``key`` is ``text_key`` of the row.
    """
    text = F.col("text")
    seen = docs.select("doc_id", text_key(text).alias("key"), _seen(text, window).alias("seen"))
    found = written(seen.select("doc_id", "key", "seen.spans", "seen.near"), "identifiers")

    near = found.where(F.size("near") > 0).select("doc_id", "key", F.explode("near").alias("n"))
    near = near.select("doc_id", "key", "n.entity", F.col("n.words").alias("words"))
    row = F.struct("doc_id", "key")
    around = F.xxhash64("words").alias("around")
    entities = near.groupBy("entity").agg(F.countDistinct(row).alias("with_entity"))
    near = near.select("doc_id", "key", "entity", around, F.explode("words").alias("term"))
    evidence = (
        near.groupBy("doc_id", "key", "term").agg(F.min("around").alias("around"))
        .groupBy("term").agg(F.countDistinct("around").alias("surroundings"))
        .select("term", (1 - F.pow(F.lit(doubt), F.col("surroundings") - 1)).alias("evidence"))
        .where(F.col("evidence") >= general)  # no mean exceeds 1, so others can't get there
    )
    terms = broadcast_if_small(written(evidence, "repeated-terms"))
    held = docs.select(F.explode(_terms(text)).alias("term")).join(terms.select("term"), "term").groupBy("term").agg(F.count("*").alias("with_term"))
    pairs = near.join(terms, "term").groupBy("entity", "term", "evidence").agg(F.countDistinct(row).alias("both"))
    total = F.lit(float(max(2, found.count())))
    known = F.log(total / F.col("with_entity"))
    mutual = F.log(total * F.col("both") / (F.greatest("with_term", "both") * F.col("with_entity")))
    share = F.when(known > 0, mutual / known).otherwise(F.lit(0.0))
    disclosure = F.sum(share * F.col("both")) / F.sum("both") * F.first("evidence")
    revealing = (
        pairs.join(held, "term").join(entities, "entity")
        .groupBy("term").agg(disclosure.alias("disclosure")).where(F.col("disclosure") >= general)
        .select("term", F.when(F.col("disclosure") >= removed, "removed").otherwise("general").alias("kind"))
    )
    more = broadcast_if_small(written(_marked_terms(docs, revealing), "marked-terms"), 100_000).alias("m")
    same = F.col("f.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("f.key") == F.col("m.key"))
    rank = {k: i for i, k in enumerate(KINDS)}
    order = F.create_map(*(F.lit(x) for kv in rank.items() for x in kv))
    everything = F.concat("f.spans", F.coalesce("m.more", F.array().cast(SPANS)))
    in_order = F.transform(
        F.array_sort(F.transform(everything, lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.alias("f").join(more, same, "left").select("f.doc_id", "f.key", in_order.alias("spans"))


def masked(text: str, spans: Iterable[Span]) -> str:
    """The text with every span replaced by its mask; of overlapping spans the first counts."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at : s.start], MASKS[s.kind]]
            at = s.end
    return "".join([*out, text[at:]])


def sanitised(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with the personal data in ``text`` removed or generalised; other texts stay as they are."""
    found = personal_data(docs, **options).where(F.size("spans") > 0).select("doc_id", "key", "spans").distinct()
    found = broadcast_if_small(written(found, "personal-data"), 100_000).alias("found")

    @F.arrow_udf("string")
    def mask(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for part in blocks(texts):
                rows = zip(texts[part].to_pylist(), spans[part].to_pylist(), strict=True)
                yield pa.array([masked(t, [Span(**s) for s in found]) if found else t for t, found in rows], pa.string())

    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (text_key(F.col("docs.text")) == F.col("found.key"))
    joined = docs.alias("docs").join(found, same, "left")
    return joined.select(*(mask("docs.text", "found.spans").alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns))
