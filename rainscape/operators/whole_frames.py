"""Arrow batches that hold whole groups of rows, such as all pixels of a frame.

Spark partitions and sorts the rows; a task then sees each group's rows one after the
other. A group here is a frame or less, so one grid bounds its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows that are handed over at once, about; a larger group is handed over whole.
ROWS = 100_000
#: Bytes that are handed over at once, about, where rows are long.
BYTES = 32 << 20


def starts_of_groups(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Positions at which a row differs from the one before in any of the keys; 0 is always one."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for key in keys:
        codes = batch.column(key)
        if not pa.types.is_integer(codes.type):
            codes = codes.dictionary_encode().indices
        values = codes.to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where a group ends."""
    waiting: list[pa.RecordBatch] = []
    rows = size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows += batch.num_rows
        size += batch.nbytes
        if rows >= ROWS or size >= BYTES:
            whole = _joined(waiting)
            last = int(starts_of_groups(whole, keys)[-1])
            if last:
                yield whole.slice(0, last)
            waiting, rows, size = [whole.slice(last)], whole.num_rows - last, 0
            if not last:
                rows = 0  # one group fills all of it: read on before looking again
    if waiting:
        yield _joined(waiting)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str | StructType,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``function`` to batches of whole groups; rows are sorted by ``keys``, then ``order``.

    The groups are dealt out over ``tasks``, by default over as many as Spark chooses.
    """
    names = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, names):
            found = function(group)
            if found is not None and found.num_rows:
                yield found

    dealt = df.repartition(*names) if tasks is None else df.repartition(tasks, *names)
    return dealt.sortWithinPartitions(*names, *order).mapInArrow(run, schema)
