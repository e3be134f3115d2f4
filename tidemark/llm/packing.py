"""Packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import heapq
import json
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.blocks import blocks
from tidemark.llm.bpe import byte_symbols
from tidemark.llm.tables import written
from tidemark.llm.words import Memo

END_OF_DOCUMENT = 0
#: The split of byte-level vocabularies: contractions, and words, numbers and signs with a space before them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: The fast encoder gives up on longer runs of white space.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
_TWO_SPACES = re.compile(r"\s\s")
_PIECES = "struct<tokens:bigint,pieces:array<struct<start:bigint,length:bigint,crc32:bigint>>>"
_ARROW_PIECES = pa.struct([
    ("tokens", pa.int64()),
    ("pieces", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("crc32", pa.int64())]))),
])


def byte_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary whose ids rise in merge order, as a fast encoder."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    order = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
    if order != sorted(order):
        raise ValueError(f"{tokenizer_file}: token ids do not rise in merge order")
    codes = {s: b for b, s in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(codes[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(2)
def token_bytes(tokenizer_file: str) -> Callable[[str], bytes]:
    """Encodes a text to its ids as unsigned 32-bit integers.

    The split pattern joins a lone space to the word behind it, so a text falls
    apart at lone spaces. The parts repeat, and each is encoded once.
    """
    encoding = byte_encoding(tokenizer_file)
    slower = lru_cache(1)(Tokenizer.from_file)

    def encode(part: str) -> bytes:
        if len(part) > LONG_SPACE and _LONG_SPACE.search(part):
            return array("I", slower(tokenizer_file).encode(part, add_special_tokens=False).ids).tobytes()
        ids = encoding.encode(part, allowed_special="all") if "<|" in part else encoding.encode_ordinary(part)
        return array("I", ids).tobytes()

    first = Memo(encode, 10_000)
    later = Memo(lambda part: encode(" " + part), 100_000)

    def ids(text: str) -> bytes:
        parts = _LONE_SPACE.split(text) if _TWO_SPACES.search(text) or text[:1] == " " or text[-1:] == " " else text.split(" ")
        return first[parts[0]] + b"".join(map(later.__getitem__, parts[1:]))

    return ids


def pieces_of(text: Column, tokenizer_file: str, length: int) -> Column:
    """A text's token count and its pieces of at most ``length`` tokens, ended by id 0."""

    @F.arrow_udf(_PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = token_bytes(tokenizer_file)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for texts in (batch[part] for batch in batches for part in blocks(batch)):
            rows = []
            for text in texts:
                ids = encode(text.as_py() or "") + end
                cuts = range(0, len(ids), 4 * length)
                parts = [(at // 4, min(len(ids) - at, 4 * length) // 4, zlib.crc32(ids[at : at + 4 * length])) for at in cuts]
                rows.append((len(ids) // 4, [dict(zip(("start", "length", "crc32"), p, strict=True)) for p in parts]))
            yield pa.array([{"tokens": n, "pieces": p} for n, p in rows], _ARROW_PIECES)

    return pieces(text)


def shortest_pack_first(histogram: Mapping[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs pieces given by how many there are of each length: ``(lengths, packs)``.

    Lengths are placed longest first, each into the emptiest packs, which are
    kept as patterns with a count: the work depends on the number of different
    lengths, not of pieces.
    """
    open_packs: list[tuple[int, int]] = []
    patterns: dict[int, tuple[tuple[int, ...], int]] = {}
    serial = 0
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if open_packs and open_packs[0][0] + size <= length:
                filled, key = heapq.heappop(open_packs)
                lengths, count = patterns.pop(key)
            else:
                filled, lengths, count = 0, (), left
            used = min(left, count)
            left -= used
            for content, packs in (((*lengths, size), used), (lengths, count - used)):
                if packs and content:
                    serial += 1
                    patterns[serial] = (content, packs)
                    heapq.heappush(open_packs, (sum(content), serial))
    return list(patterns.values())


def _places(spark: SparkSession, patterns: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """Where the pieces of each length go: ranks ``low`` up to ``high`` take one place in consecutive sequences."""
    rows, taken, sequence = [], defaultdict(int), 0
    for lengths, packs in patterns:
        offset = 0
        for size in lengths:
            rows.append((size, taken[size], taken[size] + packs, sequence - taken[size], offset))
            taken[size] += packs
            offset += size
        sequence += packs
    return spark.createDataFrame(rows, "length long, low long, high long, shift long, offset long")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024) -> DataFrame:
    """Packs every document's tokens into sequences of at most ``length``.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. A document is its ids and an end id 0, so a null or
    empty text is one piece of one token; rows that share a doc_id are packed
    each for itself. Documents are cut every ``length`` tokens. Only the number
    of pieces per length comes to the driver, where shortest-pack-first fills
    packing patterns; a piece finds its place by its rank within its length.
    """
    spark = docs.sparkSession
    read = docs.select("doc_id", pieces_of(F.col("text"), tokenizer_file, length).alias("read"))
    rows = read.select("doc_id", F.col("read.tokens").alias("doc_tokens"), F.explode("read.pieces").alias("piece"))
    parts = F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = written(
        rows.select("doc_id", "doc_tokens", "piece.*", F.pmod(F.xxhash64("doc_id", "piece"), parts).alias("part")), "pieces"
    )
    sizes = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(spark, shortest_pack_first(histogram, length))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = pieces.withColumn("row", F.row_number().over(within)).join(firsts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("first") + F.col("row") - 1)
    inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.alias("r").join(F.broadcast(places.alias("p")), (F.col("r.length") == F.col("p.length")) & inside)
    return placed.select(
        "doc_id", "start", "r.length", F.col("crc32").alias("ids_crc32"), "doc_tokens",
        (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset",
    )
