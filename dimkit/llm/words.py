"""Texts in Arrow batches: bounded pieces of work and words between ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``max_bytes`` of text; a longer text stays whole
    in a batch of its own. Before each, memory that Arrow no longer uses goes back to the machine."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)] if len(sizes) else []
        for start, end in zip(cuts, cuts[1:]):
            pa.default_memory_pool().release_unused()
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words, one after another, and where each text's words start (one more entry
    than texts). Null texts have no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return words.filter(pa.array(real)), before[np.concatenate([[0], np.cumsum(counts)])]
