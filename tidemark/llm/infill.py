"""Fill-in-middle: documents cut in three and reordered, so that a model learns to fill gaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.blocks import blocks

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: A unit is a run of ASCII letters or one other character; here in terms of UTF-8 bytes.
UNIT = r"[A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*"
#: A byte that no UTF-8 text holds.
_EDGE = b"\xff"
_RESULT = "struct<units:bigint,form:string,output:string,prefix_chars:bigint,middle_chars:bigint>"


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four whole numbers below 2**32, random but fixed for a key and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]


def _joined(units: pa.Array, chosen: pa.Array, lengths: pa.Array) -> pa.Array:
    """The chosen units of each text as one value; ``lengths`` counts them."""
    offsets = np.cumsum(np.append(0, lengths.to_numpy()), dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), units.filter(chosen)), b"")


def _rearranged(texts: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\0" + _EDGE)
    lists = pc.split_pattern(marked, pattern=_EDGE)
    # Every unit is followed by an edge, so each list ends in one empty value more than it has units.
    sizes = pc.list_value_length(lists).cast(pa.int64())
    cuts = [pc.subtract(d, pc.multiply(pc.divide(d, sizes), sizes)) for d in (first, second)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    parents, units = pc.list_parent_indices(lists), pc.list_flatten(lists)
    begins = pa.array(np.cumsum(np.append(0, sizes.to_numpy()))[:-1])
    ordinals = pc.subtract(pa.array(np.arange(len(units))), begins.take(parents))
    in_prefix, in_suffix = pc.less(ordinals, low.take(parents)), pc.greater_equal(ordinals, high.take(parents))
    prefix = _joined(units, in_prefix, low)
    middle = _joined(units, pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low))
    suffix = _joined(units, in_suffix, pc.subtract(sizes, high))
    p, s, m = (pa.scalar(mark.encode()) for mark in MARKS)
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b"")
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b"")
    plain = pc.equal(form, "plain")
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, "spm"), spm, psm).cast(pa.string()))
    chars = [pc.if_else(plain, None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64())) for part in (prefix, middle)]
    names = ["units", "form", "output", "prefix_chars", "middle_chars"]
    return pa.StructArray.from_arrays([pc.subtract(sizes, 1), form, output, *chars], names)


def fill_in_middle(text: Column, key: Column, plain: int = 10, spm: int = 20, seed: int = 1) -> Column:
    """Cuts every text at two random units and moves its middle to the end.

    Returns ``struct<units, form, output, prefix_chars, middle_chars>``. The
    cuts and the form depend on ``key`` alone, so a retried task repeats them:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``, for ``spm`` of 100 such texts: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    - ``plain``, for ``plain`` of 100 texts, for empty and null ones, and for
      texts that hold a mark themselves: the text as it is, without lengths

    Texts are rearranged about 1 MB at a time; a longer one takes some 20 times
    its own size in memory. Rows that share a key are cut by the same numbers.
    """
    whole = F.coalesce(text, F.lit(""))
    first, second, third, fourth = draws(key, seed)
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | whole.contains(mark)
    form = (
        F.when((whole == "") | marked | (third % 100 >= 100 - plain), "plain").when(fourth % 100 < spm, "spm").otherwise("psm")
    )

    @F.arrow_udf(_RESULT)
    def rearranged(texts: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        parts = [_rearranged(*(column[rows] for column in (texts, form, first, second))) for rows in blocks(texts)]
        return pa.concat_arrays(parts) if parts else _rearranged(texts, form, first, second)

    return rearranged(whole, form, first, second)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, "|".join(MARKS))
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
