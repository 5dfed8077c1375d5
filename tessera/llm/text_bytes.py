"""Texts of Arrow batches as numpy bytes, in blocks of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_blocks(batch: pa.RecordBatch, column: str, block_bytes: int = 1 << 20
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows whose texts hold about ``block_bytes`` bytes.

    Yields first row, row after the last, the UTF-8 bytes of the run's texts end to end,
    and the bounds of each text in them.  A longer text is a block of its own; a null
    text is empty.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last
