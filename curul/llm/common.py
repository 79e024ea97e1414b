"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a lookup table is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 200_000


def broadcast_if_small(stored: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    The rows are counted up to the bound, so pass a checkpointed or stored table of narrow rows.
    """
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one longer text.

    Python workers outlive their tasks, so memory that Arrow keeps for later is given back after each batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)
        del batch
        pa.default_memory_pool().release_unused()


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary array whose i-th value holds the next ``lengths[i]`` items of ``values``."""
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) * values.itemsize
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(lengths),
                                 [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])
