"""Secret scans: a keyword automaton first, patterns only at its hits, then checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.spans import ARROW_SPANS, SPANS, Span, in_code_points, ordered

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of tokens that end in a checksum of the characters before it.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_CHECKED = re.compile(rb"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_FOLD_HEX = bytes(48 if chr(i) in "0123456789abcdef" else 32 for i in range(256))


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    keywords = ahocorasick.Automaton()
    for word in (*ASSIGN_WORDS, "akia", *CHECKED_PREFIXES):
        keywords.add_word(word, (len(word), word))
    keywords.make_automaton()
    return keywords


def checksum_fits(body: bytes, check: bytes) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value = 0
    for digit in check:
        value = value * 62 + _BASE62.index(digit)
    return value == zlib.crc32(body)


def find_secrets(text: bytes) -> list[Span]:
    """Spans of one UTF-8 text in code points, by start and then kind.

    - ``assign``: a key word, ``:`` or ``=``, and a value of six or more characters
    - ``access``: an access key id of 20 or more characters
    - ``hex``: 24 or more hexadecimal digits in lower case
    - ``checked``: a token whose last six characters are a valid checksum
    """
    hits = [(at + 1 - n, word) for at, (n, word) in _automaton().iter(text.lower().decode("latin-1"))]
    found, free = [], dict.fromkeys(KINDS, 0)
    for start, word in sorted(hits):
        kind = "assign" if word in ASSIGN_WORDS else "access" if word == "akia" else "checked"
        if start < free[kind]:
            continue
        pattern = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}[kind]
        if not (m := pattern.match(text, start)):
            continue
        free[kind] = m.end()
        if kind == "assign" and len(m[1]) < 6 or kind == "access" and len(m[0]) < 20:
            continue
        if kind == "checked" and not checksum_fits(m[1], m[2]):
            continue
        found.append(Span(kind, start, m.end()))
    run, digits, at = b"0" * 24, text.translate(_FOLD_HEX), 0
    while (at := digits.find(run, at)) >= 0:
        found.append(Span("hex", at, at := _HEX.match(text, at).end()))
    return ordered(in_code_points(text, found), KINDS)


def secrets(text: Column) -> Column:
    """The secrets of every text as an array of ``kind, start, end``; a null text has none."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([find_secrets(t.as_py() or b"") for t in texts], ARROW_SPANS)

    return spans(F.encode(text, "UTF-8"))
