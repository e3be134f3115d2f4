"""The one-hash bitmap offset used for approximate unique visitors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bitmap width and hash multiplier of the visitor bitmap: 2^30 bits, and a
# polynomial string hash with multiplier 32 over the decimal text of the id.
BITMAP_BITS = 30
HASH_MULTIPLIER = 32


def bitmap_offset(user_id: str | Column, bits: int = BITMAP_BITS) -> Column:
    """Bit position of a visitor id in a bitmap of ``2**bits`` bits.

    ``h`` starts at 0 and for each character ``c`` of the id's decimal text
    becomes ``(32 * h + code(c)) mod 2**bits``. The reduction happens at every
    step, so the value never overflows. Since ``32**6 == 2**30``, only the last
    six characters matter and ids sharing them collide.
    """
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    text = c.cast("string")
    modulus = F.lit(1 << bits).cast("long")
    chars = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, 1)
    )
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(HASH_MULTIPLIER) + F.ascii(ch), modulus),
    )
