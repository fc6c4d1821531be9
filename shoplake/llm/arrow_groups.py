"""Reading sorted rows group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows again, cut only between groups; they come sorted by the integer ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = np.asarray(batch.column(column))
        if not len(groups):
            continue
        if held and held[-1].column(column)[-1].as_py() != groups[0]:
            yield pa.Table.from_batches(held)
            held = []
        begins = int(np.searchsorted(groups, groups[-1]))
        if begins:
            yield pa.Table.from_batches([*held, batch.slice(0, begins)])
            held = []
        held.append(batch.slice(begins))
    if held:
        yield pa.Table.from_batches(held)
