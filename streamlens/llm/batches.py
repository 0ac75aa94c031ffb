"""Helpers for processing Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to keep intermediate results small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, target_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total size, excluding the last item, is below ``target_size``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans multiple batches.

    Each batch is yielded with its group bounds: group ``g`` is rows ``bounds[g]:bounds[g + 1]``. This lets a task
    process thousands of small groups at once instead of making one call per group.
    """
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_changed = np.any(
            [np.diff(combined[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = np.append(0, np.flatnonzero(key_changed) + 1)
        pending_group = combined.slice(starts[-1])
        if len(starts) > 1:
            yield combined.slice(0, starts[-1]), starts
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive slices of ``data``, with ``lengths`` given in elements."""
    offsets = (np.append(0, np.cumsum(lengths)) * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
