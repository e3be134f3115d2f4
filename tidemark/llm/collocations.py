"""Phrases whose words belong together, counted in a dictionary of repeated chunks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import blocks
from tidemark.llm.tables import written
from tidemark.llm.words import mix, word_hashes

LONGEST = 4
SALTS = 8
#: One in this many words starts a chunk, by a hash of itself and the word before.
CHUNK_WORDS = 24
#: Places in the sieve of frequent phrases: 4 MB at any size of the corpus.
SIEVE_BITS = 2**25
_BITMAP = 32_768  # bits in one of Spark's bitmaps

_TO_BYTES = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNKS = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("own", pa.int32())])
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("place", pa.int32()), ("n", pa.int64())])


class Words(NamedTuple):
    """A text whose words are parted by one space, or by a line break where no phrase may cross."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    breaks: np.ndarray  # whether a line break comes before the word
    hashes: np.ndarray


def _words(text: bytes) -> Words:
    codes = np.frombuffer(text, np.uint8)
    gaps = np.flatnonzero((codes == 32) | (codes == 10))
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(codes))
    return Words(codes, starts, ends, np.append(True, codes[gaps] == 10), word_hashes(text))


def _slices(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of a UTF-8 text as strings; they may overlap."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(codes[at]))


def parse(texts: list[str], langs: list[str], every: int = CHUNK_WORDS) -> pa.RecordBatch:
    """Cuts texts into chunks that start where their content says so.

    A passage is cut alike wherever it stands, so its copies give equal chunks.
    ``own`` counts the words that belong to the chunk. Up to three more of the
    same piece follow, so that every phrase that starts in a chunk ends in it.
    """
    clean, langs = zip(*[(c, lang) for t, lang in zip(texts, langs, strict=True) if (c := _clean(t))] or [(b"", "")], strict=True)
    if not clean[0]:
        return pa.RecordBatch.from_pylist([], _CHUNKS)
    w = _words(b"\n".join(clean))
    first = np.searchsorted(w.starts, np.cumsum([0, *(len(c) + 1 for c in clean[:-1])]))
    before = np.append(np.uint64(0), w.hashes[:-1])
    begins = mix(w.hashes + before * np.uint64(3)) % np.uint64(every) == 0
    begins[first] = True
    begins = np.flatnonzero(begins)
    stops = np.append(begins[1:], len(w.starts))
    piece_ends = np.append(np.flatnonzero(w.breaks), len(w.starts))
    piece_end = piece_ends[np.searchsorted(piece_ends, stops)]
    last = np.minimum(stops + LONGEST - 1, piece_end) - 1
    chunks = _slices(w.text, w.starts[begins], w.ends[last])
    document = np.searchsorted(first, begins, side="right") - 1
    return pa.RecordBatch.from_arrays([pa.array(langs).take(pa.array(document)), chunks, pa.array((stops - begins).astype(np.int32))], schema=_CHUNKS)


def _clean(text: str) -> bytes:
    """Words of the lower-cased text parted by one space, or by a line break between pieces."""
    parts = re.sub(rb" *\n[ \n]*", b"\n", text.encode().translate(_TO_BYTES))
    return re.sub(rb"  +", b" ", parts).strip(b" \n")


def dictionary(docs: DataFrame) -> DataFrame:
    """The corpus as different chunks and how often each occurs: ``(lang, chunk, own, times)``."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch["text"]):
                yield parse(batch["text"][rows].to_pylist(), batch["lang"][rows].to_pylist())

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(chunks, "lang string, chunk string, own int")
    return found.groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _phrases(w: Words, own: np.ndarray, size: int, sieve: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words start whose two shorter parts may be frequent, and their places in the sieve."""
    inside = own.copy()
    places = None
    value = w.hashes
    for k in range(1, size + 1):
        if k > 1:
            value = mix(value[:-1] * np.uint64(5) + w.hashes[k - 1 :])
            inside = inside[:-1] & ~w.breaks[k - 1 :]
        if k == size - 1 and sieve is not None:
            known = (value % np.uint64(SIEVE_BITS)).astype(np.int64)
            places = sieve[known >> 3] >> (known & 7) & 1 == 1
    if places is not None:
        inside = inside & places[:-1] & places[1:]
    at = np.flatnonzero(inside)
    return at, (value[at] % np.uint64(SIEVE_BITS)).astype(np.int32)


def _counted(size: int, sieve: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases of ``size`` words in distinct chunks, each as often as its chunk occurs."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch["chunk"], 2**22):
                part = batch.slice(rows.start, rows.stop - rows.start)
                w = _words("\n".join(part["chunk"].to_pylist()).encode())
                own = part["own"].to_numpy()
                lengths = pc.binary_length(part["chunk"]).to_numpy() + 1
                first = np.searchsorted(w.starts, np.cumsum(lengths) - lengths)
                chunk = np.repeat(np.arange(len(first)), np.diff(first, append=len(w.starts)))
                at, place = _phrases(w, np.arange(len(w.starts)) - first[chunk] < own[chunk], size, sieve)
                found = pa.table({
                    "lang": part["lang"].take(pa.array(chunk[at])), "phrase": _slices(w.text, w.starts[at], w.ends[at + size - 1]),
                    "place": place, "n": part["times"].take(pa.array(chunk[at])),
                })
                summed = found.group_by(["lang", "phrase", "place"]).aggregate([("n", "sum")]).rename_columns(_COUNTS.names)
                yield from summed.cast(_COUNTS).to_batches()

    return counts


def _sieve(frequent: DataFrame) -> np.ndarray:
    """A bit for each place that holds a frequent phrase: ``SIEVE_BITS`` bits, however many phrases there are."""
    # Spark counts bitmaps and their bits from the number 1 on.
    number = F.col("place") + 1
    bitmaps = frequent.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    out = np.zeros((SIEVE_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for r in bitmaps.collect():
        out[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return out.reshape(-1)


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words that occur ``least`` times, and how many words each language has.

    ``(lang, phrase, words, n)`` and ``(lang, total)``. A phrase can't be
    frequent unless both phrases in it that are one word shorter are. A sieve of
    fixed size tells which may be, so most rare phrases are never built; what it
    lets through by chance is counted and dropped like any other.
    """
    chunks = written(dictionary(docs), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("total"))
    found, sieve = None, None
    for size in range(1, LONGEST + 1):
        counted = chunks.mapInArrow(_counted(size, sieve), "lang string, phrase string, place int, n long")
        summed = counted.groupBy("lang", "phrase", "place").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        level = written(summed.withColumn("words", F.lit(size)), f"phrases-of-{size}")
        sieve = _sieve(level)
        found = level if found is None else found.unionByName(level)
    return found.drop("place"), totals


def _parts(words: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def _with_parts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Every cut of every phrase in two, with the counts of both parts: ``(lang, phrase, a, k, l, r)``.

    Very many phrases start or end in the same common word, so each part's
    count is given in ``SALTS`` copies, and a phrase looks up one of them.
    """
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    cuts = phrases.select(
        "lang", "phrase", F.col("n").alias("a"), F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int").alias("salt"),
        F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), words.alias("words"),
    )
    k, size = F.col("k"), F.size("words")
    cuts = cuts.withColumns({"first": _parts(F.col("words"), F.lit(1), k), "rest": _parts(F.col("words"), k + 1, size - k)})
    copies = counts.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(copies.select("lang", "salt", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", "salt", part])
    return cuts.select("lang", "phrase", "a", "k", "l", "r")


def _in_longer(counts: DataFrame) -> DataFrame:
    """Phrases of 2 or 3 words that lie in longer frequent ones, with the count of the most frequent of those."""
    longer = counts.where(F.col("words") > 2).withColumn("split", F.split("phrase", " "))
    places = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), i -> struct(i, size))))"
    )
    parts = longer.select("lang", "n", "split", F.explode(places).alias("at"))
    return (
        parts.groupBy("lang", _parts(F.col("split"), F.col("at.i"), F.col("at.size")).alias("phrase"))
        .agg(F.max("n").alias("in_longer"))
    )


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of 2 to 4 words whose words belong together most, for each language.

    ``(lang, rank, phrase, a, l, r, n, score)``, the first ``top`` of each
    language. Texts are lower-cased (A-Z) and split at ``. , ; : ! ?`` and line
    breaks; words are what spaces and tabs part. ``a`` is how often the phrase
    occurs, at least ``least`` times, and ``n`` the language's number of words.
    Cut in two, the phrase's parts occur ``l`` and ``r`` times; of all cuts the
    one with the lowest score ``2000000 * a / (l + r)`` counts, then the earliest.
    A phrase is left out if a longer one around it makes up ``share`` % of it.
    Ties go to the more frequent and then the lesser phrase. A null language is
    ``und``; null and empty texts have no words; copies of a row count each.
    """
    counts, totals = frequent_phrases(docs, least)
    exact = "DECIMAL(20, 0)"
    score = F.expr(f"(CAST(a AS {exact}) * 2000000) DIV (CAST(l AS {exact}) + r)")
    best = (
        _with_parts(counts.where(F.col("words") > 1), counts)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    repeated = F.col("in_longer").cast(exact) * 100 >= F.col("a").cast(exact) * share
    kept = best.join(_in_longer(counts), ["lang", "phrase"], "left").where(~F.coalesce(repeated, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
