"""Arrow batches in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once; a longer text makes a portion of its own.
PORTION = 1 << 20


def portions(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``PORTION`` bytes in column ``at``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(size):
        end = max(begin + 1, int(np.searchsorted(size, (size[begin - 1] if begin else 0) + PORTION, "right")))
        yield batch.slice(begin, end - begin)
        begin = end
