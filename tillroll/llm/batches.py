"""Arrow batches of texts in portions that keep a task's memory small."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000, size: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and ``size`` bytes of ``text``, but one row at least."""
    for batch in batches:
        text = batch["text"]
        wide = pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type)
        places = np.frombuffer(text.buffers()[1] or b"", np.int64 if wide else np.int32)[text.offset : text.offset + len(text) + 1]
        ends = places[1:].astype(np.int64) - places[:1]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(at, stop - at)
            at = stop
