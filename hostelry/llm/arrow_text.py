"""Texts of Arrow batches as one run of bytes, for work on whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is a block of its own.
BLOCK = 1 << 21


def text_blocks(batches: Iterable[pa.RecordBatch], name: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that each block holds about BLOCK bytes of text."""
    for batch in batches:
        bounds = text_bytes(batch.column(name))[1]
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, where each text starts plus the end); a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def text_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``text_bytes``."""
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))
