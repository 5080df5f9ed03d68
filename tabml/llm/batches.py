"""Bounding the memory that tasks need for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text, or of lists at four bytes an item, that are worked on at a time.
SLICE = 4 << 20


def slices(parts: Iterator[pa.RecordBatch], column: int = 1, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each, or one longer row."""
    for part in parts:
        values = part.column(column)
        nested = pa.types.is_list(values.type)
        lengths = pc.multiply(pc.list_value_length(values), 4) if nested else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield part.slice(at, upto - at)
            at = upto
