"""Helpers for converting between Arrow and NumPy within a task, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the parent list index of each value."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(
        np.arange(len(lists)), lengths
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable, limit: int, size_fn: Callable = len
) -> Iterator[list]:
    """Yield consecutive batches of items, flushing each as soon as its total size reaches ``limit``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_fn(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def pack_by_target(
    records: np.ndarray, targets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct targets and a compressed blob of records for each, so one shuffle row holds many records."""
    order = np.argsort(targets, kind="stable")
    starts = run_starts(targets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    blobs = [
        compress(group.view(np.uint8)) for group in np.split(records[order], starts)[1:]
    ]
    return pa.array(targets[order[starts]], pa.int32()), pa.array(blobs, pa.binary())


def unpack_records(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress blobs from ``pack_by_target`` into one array of records, skipping nulls."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(
        b"".join(map(decompress, blobs.drop_null().to_pylist())), dtype
    )


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
