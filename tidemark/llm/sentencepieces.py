"""SentencePiece encoding that knows which bytes of the original text each piece stands for."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from tidemark.llm.blocks import blocks

SPACE = "▁"
NEVER = float("inf")
#: Words whose ids a task remembers; beyond them it starts afresh.
KNOWN_WORDS = 400_000
_NORMAL, _CONTROL, _BYTE = 1, 3, 6
_ENCODED = "struct<ids:array<int>,starts:array<int>,ends:array<int>>"
_DIGESTS = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string,spans_sha256:string>"


class CharacterMap:
    """What a model's compiled character map replaces; at each place the longest key counts.

    The map is a double-array trie, whose units hold a label, an offset to their
    children and whether a value lies there, and the replacements behind it.
    """

    def __init__(self, compiled: bytes):
        self.replacement: dict[str, bytes] = {}
        if compiled:
            size = int.from_bytes(compiled[:4], "little")
            self._read(np.frombuffer(compiled[4 : 4 + size], "<u4"), compiled[4 + size :])
        self.longest = max(map(len, self.replacement), default=0)
        single = {k for k in self.replacement if len(k) == 1}
        first, second = ({k[i] for k in self.replacement if len(k) > 1} for i in (0, 1))
        shown = ["".join(map(re.escape, sorted(s))) for s in (single, first, second)]
        options = [f"[{shown[0]}]"] * bool(single) + [f"[{shown[1]}](?=[{shown[2]}])"] * bool(first)
        self.possible = re.compile("|".join(options)) if options else None

    def _read(self, units: np.ndarray, strings: bytes) -> None:
        labels = np.arange(1, 256, dtype=np.uint32)

        def children(unit: np.ndarray) -> np.ndarray:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        nodes, keys = children(units[:1]), [b""]
        while keys:
            at = nodes[:, None] ^ labels
            found = (units[np.minimum(at, len(units) - 1)] & 0x800000FF == labels) & (at < len(units))
            parents, which = np.nonzero(found)
            at = at[parents, which]
            nodes = at ^ children(units[at])
            keys = [keys[p] + bytes([b + 1]) for p, b in zip(parents.tolist(), which.tolist(), strict=True)]
            for i in np.flatnonzero(units[at] & 0x100).tolist():
                value = int(units[nodes[i]]) & 0x7FFFFFFF
                self.replacement[keys[i].decode()] = strings[value : strings.index(b"\0", value)]

    def edits(self, text: str) -> list[tuple[int, int, bytes]]:
        """``(start, end, replacement)`` of every replaced stretch, in characters."""
        found, free = [], 0
        for hit in self.possible.finditer(text) if self.possible else ():
            at = hit.start()
            if at < free:
                continue
            for length in range(min(self.longest, len(text) - at), 0, -1):
                new = self.replacement.get(text[at : at + length])
                if new is not None:
                    free = at + length
                    found.append((at, free, new))
                    break
        return found


class Pieces(NamedTuple):
    """Token ids and the bytes of the original UTF-8 text that each of them stands for."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes with a byte-pair model of the SentencePiece kind that falls back to bytes."""

    def __init__(self, model: bytes):
        spec = proto.ModelProto()
        spec.ParseFromString(model)
        kinds = {p.type for p in spec.pieces}
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or kinds - {_NORMAL, 2, _CONTROL, _BYTE}:
            raise ValueError("not a byte-pair model with byte fallback and without pieces of the user's own")
        self.rules = spec.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        normal = [(i, p) for i, p in enumerate(spec.pieces) if p.type == _NORMAL]
        self.ids = {p.piece: i for i, p in normal}
        self.cost = {p.piece: -p.score for _, p in normal}
        self.first_byte = next(i for i, p in enumerate(spec.pieces) if p.type == _BYTE)
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.raw = [self._raw(i, p) for i, p in enumerate(spec.pieces)]
        self.width = np.array([len(r) for r in self.raw])
        # Where pieces hold the space sign only in front, no merge crosses the start of a word, or a character in no piece.
        apart = all(SPACE not in p.piece.lstrip(SPACE) for _, p in normal)
        held = {c for piece in self.ids for c in piece}
        alone = "".join(re.escape(chr(c)) for c in range(128) if c != 32 and chr(c) not in held)
        self.words = re.compile(f"[{alone}]+| *[^ {alone}]+| +" if apart and alone else "(?s:.+)")
        self.known: dict[str, bytes] = {}
        self._pairs()

    def _raw(self, i: int, piece: proto.ModelProto.SentencePiece) -> bytes:
        if piece.type == _BYTE:
            return bytes([i - self.first_byte])
        return b"" if piece.type != _NORMAL else piece.piece.replace(SPACE, " ").encode()

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces, and for each of its bytes, and its end, the original byte it comes from.

        All bytes of a character or of a replacement come from where the
        replaced character starts. The space sign stands as a plain space here.
        """
        raw = text.encode()
        end, source = len(raw), np.arange(len(raw))
        codes = np.frombuffer(raw, np.uint8)
        if end != len(text):
            leads = codes & 0xC0 != 0x80
            source = np.maximum.accumulate(np.where(leads, source, 0))
        if edits := self.map.edits(text):
            place = [*np.unique(source).tolist(), end]
            parts, sources, at = [], [], 0
            for start, stop, new in edits:
                parts += [raw[at : place[start]], new]
                sources += [source[at : place[start]], np.full(len(new), place[start])]
                at = place[stop]
            raw = b"".join([*parts, raw[at:]])
            source = np.concatenate([*sources, source[at:]])
            codes = np.frombuffer(raw, np.uint8)
        if self.rules.remove_extra_whitespaces:
            keep = codes != 32
            keep[1:] |= keep[:-1].copy()
            source, raw = source[keep], codes[keep].tobytes()
        if not raw:
            return "", np.zeros(1, np.int64)
        if self.rules.add_dummy_prefix:
            raw, source = b" " + raw, np.append(source[0], source)
        if SPACE in text:  # its own sign counts as a space from here
            codes = np.frombuffer(raw + b"  ", np.uint8)
            sign = np.flatnonzero((codes[:-2] == 0xE2) & (codes[1:-1] == 0x96) & (codes[2:] == 0x81))
            source = np.delete(source, np.concatenate([sign + 1, sign + 2]))
        normal = raw.decode().replace(SPACE, " ")
        if self.rules.remove_extra_whitespaces and normal[-1] == " ":
            normal = normal.rstrip(" ")
            length = len(normal.encode())
            end, source = source[length], source[:length]
        return normal, np.append(source, end)

    def _pairs(self) -> None:
        """Prepares merging of many words at once: what each pair of neighbours costs and merges to."""
        ids = self.ids
        self.symbol = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        found = [
            (ids[piece[:cut]] * len(self.raw) + ids[piece[cut:]], i)
            for piece, i in ids.items() for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids
        ]
        keys, merged = np.array([*found, (2**62, 0)], np.int64).T
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], merged[order].astype(np.int32)
        costs = np.full(len(self.raw), NEVER)
        costs[list(self.ids.values())] = [self.cost[p] for p in self.ids]
        self.pair_cost = costs[self.merged]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * np.int64(len(self.raw)) + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.pair_cost[at], NEVER), self.merged[at]

    def merge_words(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers: the cheapest and then leftmost pair merges, until none can.

        Words of similar length are merged side by side; very long ones and those
        with characters that the model doesn't know one by one.
        """
        out: dict[str, bytes] = {}
        order = sorted(words, key=len)
        for start in range(0, len(order), 4096):
            group = order[start : start + 4096]
            size = len(group[-1])
            if size <= 64:
                codes = np.frombuffer("".join([w.ljust(size, "\0") for w in group]).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
                ids = self.symbol[codes].reshape(-1, size)
                lengths = np.fromiter(map(len, group), np.int64, len(group))
                ids[np.arange(size) >= lengths[:, None]] = -1
                fits = (ids >= 0).sum(axis=1) == lengths
                known = [w for w, fit in zip(group, fits.tolist(), strict=True) if fit]
                out.update(zip(known, self._merge_rows(ids[fits]), strict=True))
            for word in group:
                if word not in out:
                    out[word] = self._merge_one(word.replace(" ", SPACE))
        return [out[w] for w in words]

    def _merge_rows(self, ids: np.ndarray) -> list[bytes]:
        n, size = ids.shape
        ids = np.column_stack([ids, np.full(n, -1, np.int32)])
        after, before = np.tile(np.arange(1, size + 2), (n, 1)), np.tile(np.arange(-1, size), (n, 1))
        costs, merged = self._pair(ids[:, :-1], ids[:, 1:])
        rows = np.arange(n)
        while len(rows):
            at = costs[rows].argmin(axis=1)
            can = costs[rows, at] < NEVER
            rows, at = rows[can], at[can]
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            new = ids[rows, at] = merged[rows, at]
            ids[rows, gone] = -1
            costs[rows, np.minimum(gone, size - 1)] = NEVER
            after[rows, at], before[rows, np.minimum(right, size)] = right, at
            costs[rows, at], merged[rows, at] = self._pair(new, ids[rows, np.minimum(right, size)])
            has = left >= 0
            rows_left, left = rows[has], left[has]
            costs[rows_left, left], merged[rows_left, left] = self._pair(ids[rows_left, left], new[has])
        held = ids >= 0
        ends = 4 * np.cumsum(held.sum(axis=1))
        flat = ids[held].tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def _merge_one(self, word: str) -> bytes:
        parts, n, cost = list(word), len(word), self.cost
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(cost[a + b], i, 2) for i, (a, b) in enumerate(zip(word, word[1:], strict=False)) if a + b in cost]
        heapify(queue)
        while queue:
            _, i, length = heappop(queue)
            j = after[i]
            if not parts[i] or j == n or len(parts[i]) + len(parts[j]) != length:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            j = after[i] = after[j]
            if j < n:
                before[j] = i
            for left, right in ((before[i], i), (i, j)):
                if left >= 0 and right < n and (pair := parts[left] + parts[right]) in cost:
                    heappush(queue, (cost[pair], left, len(pair)))
        ids: list[int] = []
        for part in filter(None, parts):
            i = self.ids.get(part)
            ids += [self.first_byte + b for b in part.encode()] if i is None else [i]
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: Sequence[str]) -> list[Pieces]:
        """Ids of whole texts between the begin and end ids, whose spans are empty."""
        normal = [self.normalised(t) for t in texts]
        words = [self.words.findall(n) for n, _ in normal]
        missing = list({w for ws in words for w in ws if w not in self.known})
        if len(self.known) + len(missing) > KNOWN_WORDS:
            self.known.clear()
            missing = list({w for ws in words for w in ws})
        self.known.update(zip(missing, self.merge_words(missing), strict=True))
        out = []
        for ws, (_, source) in zip(words, normal, strict=True):
            inner = np.frombuffer(b"".join(map(self.known.__getitem__, ws)), "<i4")
            at = source[np.append(0, np.cumsum(self.width[inner]))]
            ids = np.concatenate([[self.begin], inner, [self.end]])
            spans = (np.concatenate([[0], at]), np.concatenate([[0], at[1:], at[-1:]]))
            out.append(Pieces(*(a.astype("<i4") for a in (ids, *spans))))
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the pieces, without the space that encoding put in front."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        if raw[:1] == b" " and (self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces):
            raw = raw[1:]
        return raw.decode("utf-8", "replace")


@lru_cache(2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(file: str) -> bytes:
    """The model's content, which tasks carry along: executors needn't see the file."""
    with open(file, "rb") as model:
        return model.read()


def _encoded(texts: pa.Array, pieces: PieceEncoder) -> Iterator[Pieces]:
    for rows in blocks(texts):
        yield from pieces.encode([t or "" for t in texts[rows].to_pylist()])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int32)]), pa.int32()))


def encode(text: Column, model: bytes) -> Column:
    """``struct<ids, starts, ends>`` of every whole text: its tokens and their bytes in the original text.

    ``model`` is the content of the model file. The ids are those of the
    SentencePiece library with begin and end ids. ``starts`` and ``ends`` are
    offsets into the text as UTF-8. A character that falls back to bytes belongs
    to the last of them; the others are empty there. A null text counts as empty.
    """

    @F.arrow_udf(_ENCODED)
    def pieces(texts: pa.Array) -> pa.Array:
        found = list(_encoded(texts, encoder(model)))
        return pa.StructArray.from_arrays([_lists([getattr(p, f) for p in found]) for f in Pieces._fields], Pieces._fields)

    return pieces(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of every list of ids; null for null."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else encoder(model).decode(ids) for ids in lists.to_pylist()], pa.string())

    return texts(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Encodes and decodes every text and returns only the number of tokens and digests.

    ``struct<n_tokens, ids_sha256, decoded_sha256, spans_sha256>``: SHA-256 of the
    ids and of the spans' starts and ends as little-endian 32-bit integers, and of
    the decoded text. To compare two corpora or libraries this moves no ids.
    """

    @F.arrow_udf(_DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        pieces, rows = encoder(model), []
        for ids, starts, ends in _encoded(texts, pieces):
            parts = (ids.tobytes(), pieces.decode(ids.tolist()).encode(), starts.tobytes() + ends.tobytes())
            rows.append((len(ids), *(hashlib.sha256(p).hexdigest() for p in parts)))
        names = ["n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"]
        return pa.array([dict(zip(names, r, strict=True)) for r in rows], pa.struct([(names[0], pa.int64()), *((n, pa.string()) for n in names[1:])]))

    return digests(text)
