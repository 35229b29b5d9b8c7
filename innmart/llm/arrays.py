"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `target_bytes` of text to bound task memory. Individual texts are never split."""
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())
        boundaries = [*run_starts(offsets[:-1] // target_bytes), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key_cols` so that no group spans batches. A batch grows by at most one group."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = run_starts(*(np.asarray(batch[name]) for name in key_cols))[
            -1
        ]
        if last_group_start or (
            pending and any(pending[0][name][0] != batch[name][0] for name in key_cols)
        ):
            yield from pa.Table.from_batches(
                [*pending, batch[:last_group_start]]
            ).combine_chunks().to_batches()
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
