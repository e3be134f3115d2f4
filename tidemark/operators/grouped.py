"""Per-group Python over sorted partitions, for scans the built-in operators cannot express.

``applyInPandas`` pays a fixed cost per group (a pandas frame in, a pandas
frame out), which dominates when there are many small groups.
``map_sorted_groups`` instead hash-partitions by the group key, sorts within
each partition and streams the partition through ``mapInPandas``: each Arrow
batch is cut at group boundaries, the function runs on numpy slices of every
complete group and returns plain tuples, and one output frame is built per
batch. The unfinished last group is carried into the next batch, so memory
stays at one batch plus one group.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

# The per-group loop runs in executor Python workers; ship this module's code
# with the task so it runs where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULLABLE_DTYPES = {
    LongType: "Int64",
    IntegerType: "Int32",
    ShortType: "Int16",
    ByteType: "Int8",
    BooleanType: "boolean",
}


def _frame(rows: list[tuple], names: list[str], dtypes: list[str | None]):
    """Rows as a pandas frame whose integer columns keep nulls and exact values."""
    import pandas as pd

    columns = list(zip(*rows)) if rows else [() for _ in names]
    data = {}
    for name, dtype, values in zip(names, dtypes, columns):
        data[name] = pd.array(list(values), dtype=dtype) if dtype else list(values)
    return pd.DataFrame(data, columns=names)


def _groups(batches, group_cols: list[str], fn, names, dtypes):
    import numpy as np
    import pandas as pd

    # Pieces of the group still open at the end of the last batch; they are
    # joined once, when the group ends, so a long group is copied only once.
    pending: list = []

    def flush() -> list[tuple]:
        g = pending[0] if len(pending) == 1 else pd.concat(pending, ignore_index=True)
        return list(fn({c: g[c].to_numpy() for c in g.columns}))

    for batch in batches:
        n = len(batch)
        if not n:
            continue
        arrays = {c: batch[c].to_numpy() for c in batch.columns}
        change = np.zeros(n, dtype=bool)
        for c in group_cols:
            v = arrays[c]
            change[1:] |= v[1:] != v[:-1]
        if pending:
            last = pending[-1]
            change[0] = any(last[c].iloc[-1] != arrays[c][0] for c in group_cols)
        else:
            change[0] = True
        starts = np.flatnonzero(change).tolist()
        rows: list[tuple] = []
        if pending:
            head = starts[0] if starts else n
            if head:
                pending.append(batch.iloc[:head])
            if starts:
                rows.extend(flush())
                pending = []
        for a, b in zip(starts[:-1], starts[1:]):
            rows.extend(fn({c: v[a:b] for c, v in arrays.items()}))
        if starts:
            pending = [batch.iloc[starts[-1]:]]
        if rows:
            yield _frame(rows, names, dtypes)
    if pending:
        rows = flush()
        if rows:
            yield _frame(rows, names, dtypes)


def map_sorted_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    fn: Callable,
    schema: str | StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Runs ``fn`` on every group, rows sorted by ``order_cols``.

    ``fn`` receives the group as ``{column: numpy array}`` and returns an
    iterable of tuples in ``schema`` order. Group keys must not be null.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = schema.fieldNames()
    dtypes = [_NULLABLE_DTYPES.get(type(f.dataType)) for f in schema.fields]
    arranged = df.repartition(n, *group_cols).sortWithinPartitions(*group_cols, *order_cols)

    def run(batches: Iterator) -> Iterator:
        yield from _groups(batches, group_cols, fn, names, dtypes)

    return arranged.mapInPandas(run, schema)
