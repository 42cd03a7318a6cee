"""Texts of an Arrow column as UTF-8 bytes in NumPy, and sums over them for each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
#: Each byte, with A-Z as a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: index of the first, their bytes, and each text's edges in them.

    A null text counts as empty. A text is never cut, so a longer one has a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two ``edges``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]
