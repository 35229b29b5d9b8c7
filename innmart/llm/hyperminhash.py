"""HyperMinHash sketches, which store each bucket's minimum hash as a leading-zero count and a few mantissa bits.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). Registers are 16 bits wide; 0 marks an empty bucket.
"""

import numpy as np

from innmart.llm.arrays import counts_to_offsets, counts_to_run_ids, run_starts, mix64

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits read after the bucket index, limited to what a double represents exactly.
VALUE_BITS = 53


def sketch_sets(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the registers and cardinality of each set, given as a contiguous run of `hashes`. Sorts runs in place."""
    offsets = counts_to_offsets(counts)
    set_idx = counts_to_run_ids(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    bucket = hashes >> (64 - BUCKET_BITS)
    min_idx = run_starts(set_idx, bucket)
    fraction, exponent = np.frexp(
        (((hashes[min_idx] << BUCKET_BITS) >> (64 - VALUE_BITS)) | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(counts), NUM_BUCKETS), np.uint16)
    registers[set_idx[min_idx], bucket[min_idx]] = (
        VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers, np.bincount(
        set_idx[run_starts(set_idx, hashes)], minlength=len(counts)
    )


def band_keys(registers: np.ndarray, band_rows: int) -> np.ndarray:
    """Compute an LSH key per sketch and band of `band_rows` registers. The sets must be non-empty.

    Sketches are densified: each empty bucket copies the first non-empty bucket in its own random probe order, so that
    small sets match at a position as often as large sets of the same similarity.
    """
    probe_orders = np.argsort(
        mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        ),
        axis=0,
    )
    source_buckets = np.tile(np.arange(NUM_BUCKETS), (len(registers), 1))
    sketch, bucket = np.nonzero(registers == 0)
    for probes in probe_orders:
        source_buckets[sketch, bucket] = source = probes[bucket]
        still_empty = registers[sketch, source] == 0
        sketch = sketch[still_empty]
        bucket = bucket[still_empty]
    densified = (
        source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
    ).view(np.uint64)
    n_bands = NUM_BUCKETS // band_rows
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for row in range(band_rows):
        keys = mix64(keys + densified[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected register collisions for disjoint sets of these sizes, summed over leading-zero counts."""
    load_a = size_a[:, None] / NUM_BUCKETS
    load_b = size_b[:, None] / NUM_BUCKETS
    interval_width = 0.5 ** np.arange(1, VALUE_BITS + 1)
    p_none_lower = np.exp(-(load_a + load_b) * interval_width)
    p_collision = (
        interval_width
        / (1 << MANTISSA_BITS)
        * load_a
        * load_b
        / (load_a + load_b)
        * p_none_lower
        * (1 - p_none_lower)
    )
    return NUM_BUCKETS * p_collision.sum(axis=1)


def estimate_jaccard(
    registers_a: np.ndarray,
    registers_b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's collision-corrected Jaccard estimate and the number of non-empty buckets it is based on."""
    n_matching = np.count_nonzero(
        (registers_a == registers_b) & (registers_a != 0), axis=1
    )
    n_nonempty = np.count_nonzero(registers_a | registers_b, axis=1)
    return (n_matching - expected_collisions(size_a, size_b)) / n_nonempty, n_nonempty
