"""Whole groups from Arrow batches that are sorted by their group column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[object, pa.Table]]:
    """Yield ``(value, rows)`` for each run of equal values; one group is in memory at a time."""
    held: list[pa.RecordBatch] = []
    value = None
    for batch in batches:
        keys = batch.column(column)
        if not len(keys):
            continue
        values = keys.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and values[start] != value:
                yield value, pa.Table.from_batches(held)
                held = []
            value = values[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield value, pa.Table.from_batches(held)
