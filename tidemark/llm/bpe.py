"""Byte-pair encoding and decoding, with a segment tree over adjacent pairs."""

from __future__ import annotations

import hashlib
import json
import string
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.blocks import blocks
from tidemark.llm.words import Memo

#: White space as Unicode has it; Python's ``split`` would add some control characters.
SPACES = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_CHUNK = regex.compile(f"[^{SPACES}]+")
_NEVER = np.int64(2**62)
_DIGESTS = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
_ARROW_DIGESTS = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with a vocabulary of lower-cased words that end in ``</w>``.

    Many words are merged side by side. Each has a segment tree whose leaves
    are its adjacent pairs, valued by merge rank and then position, so the root
    names the leftmost pair of the lowest rank. A merge changes up to three
    leaves and their ancestors, until no pair can merge.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([self.width - 1, *self.special.values()]) + 1)
        for token, i in (vocabulary | self.special).items():
            self.tokens[i] = token
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.chunks = Memo(None, 400_000)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NEVER)

    def merge_words(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers. Words of similar length share one array."""
        out = [b""] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_size.setdefault(max(1, (len(w) - 1).bit_length()), []).append(i)
        for bits, members in by_size.items():
            step = max(1, 2**20 >> bits)
            for start in range(0, len(members), step):
                group = members[start : start + step]
                for i, ids in zip(group, self._merge([words[i] for i in group], 2**bits), strict=True):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        n = len(words)
        lengths = np.array([len(w) for w in words])
        held = np.arange(leaves)[None, :] < lengths[:, None]
        ids = np.full((n, leaves + 1), -1, np.int64)
        ids[:, :leaves][held] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.array([w[-1] for w in words])
        ids[np.arange(n), lengths - 1] = self.last[ends]
        after = np.tile(np.arange(1, leaves + 2), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        tree = np.full((n, 2 * leaves), _NEVER)
        place = np.arange(leaves)

        def value(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == _NEVER, _NEVER, rank * leaves + at)

        tree[:, leaves:] = value(self.rank(ids[:, :-1], ids[:, 1:]), place)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        active = np.flatnonzero(tree[:, 1] < _NEVER)
        while len(active):
            rank, at = np.divmod(tree[active, 1], leaves)
            gone = after[active, at]
            behind = after[active, gone]
            ids[active, at] = self.merged[rank]
            ids[active, gone] = -1
            after[active, at] = behind
            before[active, np.minimum(behind, leaves)] = at
            ahead = before[active, at]
            right = np.where(behind <= leaves, ids[active, np.minimum(behind, leaves)], -1)
            left = np.where(ahead >= 0, ids[active, ahead], -1)
            new = self.merged[rank]
            self._set(tree, active, leaves + gone, np.full(len(active), _NEVER))
            self._set(tree, active, leaves + at, value(self.rank(new, right), at))
            has = ahead >= 0
            self._set(tree, active[has], leaves + ahead[has], value(self.rank(left, new), ahead)[has])
            active = active[tree[active, 1] < _NEVER]
        ends = 4 * np.cumsum((ids >= 0).sum(axis=1))
        flat = ids[ids >= 0].astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, node: np.ndarray, values: np.ndarray) -> None:
        inside = node < tree.shape[1]
        rows, node = rows[inside], node[inside]
        tree[rows, node] = values[inside]
        for _ in range(tree.shape[1].bit_length() - 2):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def words_of(self, chunk: str) -> list[bytes]:
        """A chunk without white space, normalised and split into words."""
        lowered = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        if lowered.isalpha():
            return [lowered.encode()]
        if lowered[:-1].isalpha() and lowered[-1] in string.punctuation:
            return [lowered[:-1].encode(), lowered[-1].encode()]
        return [w.encode() for w in self.word.findall(lowered)]

    def encode_batch(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of whole texts; special tokens that a text spells out count as such."""
        parts = [self._parts(t) for t in texts]
        known = self.chunks
        missing = list({c for p in parts for c in p if c not in known})
        if len(known) + len(missing) > known.size:
            known.clear()
            missing = list({c for p in parts for c in p})
        split = [[] if c in self.special else self.words_of(c) for c in missing]
        distinct = list({w for words in split for w in words})
        ids = dict(zip(distinct, self.merge_words(distinct), strict=True))
        for chunk, words in zip(missing, split, strict=True):
            special = self.special.get(chunk)
            known[chunk] = b"".join(map(ids.__getitem__, words)) if special is None else np.array([special], "<i4").tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, p)), "<i4") for p in parts]

    def _parts(self, text: str) -> list[str]:
        if "<|" not in text:
            return _CHUNK.findall(text)
        out = []
        for part in self.specials.split(text):
            out += [part] if part in self.special else _CHUNK.findall(part)
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The tokens' own strings joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of every text as ``array<int>``; a null text has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(tokenizer_file)
        for texts in batches:
            found = []
            for start in range(0, len(texts), 512):
                found += bpe.encode_batch([t or "" for t in texts[start : start + 512].to_pylist()])
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.concatenate(found) if found else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))

    return ids(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of every list of token ids; null for null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(tokenizer_file)
        for lists in batches:
            ids = lists.flatten().to_numpy()
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            found = [bpe.decode(part.tolist()) for part in np.split(ids, ends)[:-1]]
            yield pa.array(found, pa.string(), mask=~lists.is_valid().to_numpy(zero_copy_only=False))

    return texts(ids)


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """Encodes and decodes every text and returns only the number of tokens and digests.

    ``struct<n_tokens, ids_sha256, decoded_sha256>``: SHA-256 of the decimal ids
    joined by spaces and of the decoded text. One Python step does it all, so a
    task keeps one vocabulary and no ids are moved.
    """

    @F.arrow_udf(_DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        bpe, rows = encoder(tokenizer_file), []
        for part in blocks(texts):
            for ids in bpe.encode_batch([t or "" for t in texts[part].to_pylist()]):
                ids = ids.tolist()
                digest, decoded = (hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), bpe.decode(ids)))
                rows.append({"n_tokens": len(ids), "ids_sha256": digest, "decoded_sha256": decoded})
        return pa.array(rows, _ARROW_DIGESTS)

    return digests(text)
