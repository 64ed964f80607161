"""Reading whole Arrow text columns as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 256 << 10


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array, and where each text starts and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends - ends[0]


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The array in runs of about 256 KB of text, so that work arrays stay small."""
    ends = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + _SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop
