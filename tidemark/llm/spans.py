"""Marked spans of a text: their type, offsets and digests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Span(NamedTuple):
    """Bytes or code points from ``start`` up to, not including, ``end``."""

    kind: str
    start: int
    end: int


def in_code_points(text: bytes, spans: Iterable[Span]) -> list[Span]:
    """Byte offsets of a UTF-8 text turned into code point offsets."""
    if text.isascii():
        return list(spans)
    edges = {0: 0}
    last = 0
    spans = list(spans)
    for at in sorted({e for s in spans for e in (s.start, s.end)}):
        edges[at] = edges[last] + len(text[last:at].decode("utf-8", "replace"))
        last = at
    return [Span(s.kind, edges[s.start], edges[s.end]) for s in spans]


def ordered(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then in the order of ``kinds``."""
    rank = {k: i for i, k in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s.start, rank[s.kind], s.end))


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def listed_kinds(spans: str, kinds: Sequence[str]) -> Column:
    return listed(F.filter(spans, lambda s: s["kind"].isin(*kinds)))
