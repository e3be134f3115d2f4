"""Arrow columns in blocks of bounded size, so that a task's memory doesn't follow its batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def blocks(texts: pa.Array, size: int = 2**20) -> Iterator[slice]:
    """Consecutive rows of ``texts`` that hold about ``size`` bytes together; a longer text has a block of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield slice(start, stop)
        start = stop
