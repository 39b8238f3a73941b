"""Arrow batches cut to a bounded amount of text, and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once; a longer text is a batch of its own.
TEXT_BYTES = 8_000_000


def bounded(batches: Iterator[pa.RecordBatch], at: int, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts, in column ``at``, have at most ``size`` bytes together, or that hold one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and how many each text has; a null text has none."""
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    cut = pc.ascii_split_whitespace(trimmed)
    words, counts = cut.flatten(), cut.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        words = words.filter(pc.greater(pc.binary_length(words), 0))
        counts = np.where(empty, 0, counts)
    return words, counts
