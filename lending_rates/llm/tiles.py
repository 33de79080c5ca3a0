"""Comparing the residents of a tile with its visitors, in one pass over sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def meetings(batches: Iterator[pa.RecordBatch], keys: list[str],
             payload: Callable[[pa.RecordBatch], tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Yield ``(residents, visitors)`` of each tile, visitors in slices.

    The rows come sorted by ``keys`` and then by the column ``visitor``, so all
    residents of a tile (``visitor`` = 0) precede its visitors.  Only the
    residents are held in memory.  ``payload`` gives the arrays to compare.
    """
    here, residents = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False)
                   for k in [*keys, "visitor"]]
        arrays = payload(batch)
        change = np.zeros(batch.num_rows - 1, bool)
        for column in columns:
            change |= column[1:] != column[:-1]
        starts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(starts, starts[1:]):
            tile = tuple(column[lo] for column in columns[:-1])
            if tile != here:
                here, residents = tile, []
            part = tuple(x[lo:hi] for x in arrays)
            if not columns[-1][lo]:
                residents.append(part)
            elif residents:
                if len(residents) > 1:
                    residents = [tuple(np.concatenate(x) for x in zip(*residents))]
                yield residents[0], part
