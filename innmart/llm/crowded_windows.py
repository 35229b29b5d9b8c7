"""Match each window of a hot key against all earlier windows with that key, using the shingles around their centres.

Two passages can only be similar if most of their shingles are repeated in the corpus. This bound prunes documents that
merely share a common line without enumerating their pairs. Unique shingles are masked, so windows that differ only in
those compare equal and can be deduplicated to the first occurrence.

A probe is a window with an unresolved word, and its candidates are the windows it is compared with. Bounds on their
shingle overlap limit the exact comparison to the few pairs that could resolve such a word.

A packed position holds the batch row index in the high bits and the position in that row's text in the low bits.
"""

from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa

from innmart.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    to_list_array,
    counts_to_run_ids,
    ranges,
    run_starts,
)
from innmart.llm.compact_windows import HASH_FUNCTION_BITS, passages_apart

if TYPE_CHECKING:
    from innmart.llm.passage_dedup import PassageSimilarity

ROW_STRIDE = 1 << 32
MASKED_TOKEN = 0
SHARED_WINDOWS_SCHEMA = "doc_id long, windows binary, crowded long"
SHARED_WINDOW_DTYPE = np.dtype(
    [("at", "<i4"), ("left", "<i4"), ("right", "<i4"), ("key", "<i8"), ("crowded", "?")]
)
SPANS_SCHEMA = "doc_id long, stretches array<struct<first: long, after: long>>, tokens binary, earlier binary"
# A window's context starts at `first` in the document text, and at `offset` in the tokens of the document's spans.
WINDOW_CONTEXT_SCHEMA = "key long, doc_id long, centre long, first long, offset long, length long, digest long, open binary"
TILE_KEY = ("key", "row", "column")
# Candidates and probes per block. Each candidate takes one bit of a 64-bit mask.
BLOCK_MEMBERS, BLOCK_STRAYS = 64, 128


def shared_windows(windows: np.ndarray) -> pa.RecordBatch:
    """Group repeated `windows` by document, counting in `crowded` the hash functions that produced a hot key.

    A key is hot if matching later documents against its first occurrence leaves other pairs unchecked.
    """
    windows = windows.take(np.lexsort((windows["at"].copy(), windows["doc_id"].copy())))
    starts = run_starts(windows["doc_id"])
    hash_idx = windows["key"] & ((1 << HASH_FUNCTION_BITS) - 1)
    records = windows[list(SHARED_WINDOW_DTYPE.names)].astype(SHARED_WINDOW_DTYPE)
    return pa.record_batch(
        {
            "doc_id": windows["doc_id"][starts],
            "windows": _slices_to_binary(
                records, starts, np.diff(starts, append=len(records))
            ),
            "crowded": _bits(
                np.bitwise_or.reduceat(windows["crowded"] << hash_idx, starts)
            ).sum(1, np.int64),
        }
    )


def flatten_windows(column: pa.Array) -> list[np.ndarray]:
    """Flatten `shared_windows` output, in order, into packed centre, left and right positions, keys and hot flags."""
    windows, counts = _joined(column, SHARED_WINDOW_DTYPE)
    packed_positions = [
        counts_to_run_ids(counts) * ROW_STRIDE + windows[name]
        for name in ("at", "left", "right")
    ]
    return [*packed_positions, windows["key"].copy(), windows["crowded"].copy()]


def find_hot_key_positions(
    windows: pa.Array, counts: np.ndarray, similarity: "PassageSimilarity"
) -> tuple:
    """Return the rows and positions around windows that share a subsequence with enough windows, at least one hot."""
    centre, left, right, _, is_hot = flatten_windows(windows)
    lo, hi = np.searchsorted(centre, (left, right + 1))
    i = counts_to_run_ids(hi - lo)
    j = ranges(lo, hi - lo)
    overlap = np.minimum(right[i], right[j]) - np.maximum(left[i], left[j]) + 1
    is_match = (
        (left[j] <= centre[i]) & (centre[i] <= right[j]) & (overlap >= similarity.span)
    )
    n_matches, n_hot = (
        np.bincount(i[mask], minlength=len(centre))
        for mask in (is_match, is_match & is_hot[j])
    )
    row, pos = np.divmod(
        centre[(n_matches >= similarity.min_hashes) & (n_hot > 0)], ROW_STRIDE
    )
    starts = np.maximum(pos - similarity.reach, 0)
    ends = np.minimum(pos + similarity.reach + 1, counts[row])
    return np.divmod(
        _expand_intervals(row * ROW_STRIDE + starts, row * ROW_STRIDE + ends),
        ROW_STRIDE,
    )


def is_within_removed_ranges(
    removed_ranges: pa.Array, row: np.ndarray, at: np.ndarray, n_words: int
) -> np.ndarray:
    """Check whether the `n_words` words from each position lie within one of its row's removed word ranges."""
    starts, ends = _flatten_positions(removed_ranges, ("first", "after"))
    return _is_within_intervals(
        row * ROW_STRIDE + at, *_merge_intervals(starts, ends - n_words + 1)
    )


def repeated_stretches(
    shingles: np.ndarray, similarity: "PassageSimilarity"
) -> pa.RecordBatch:
    """Given all repeated shingles of some documents, return the spans with enough of them to contain a passage.

    `tokens` concatenates the tokens of a document's spans, and `earlier` flags those that have an earlier occurrence.
    """
    row, doc_ids = pd.factorize(np.ascontiguousarray(shingles["doc_id"]))
    positions = row * ROW_STRIDE + shingles["at"]
    order = np.argsort(positions)
    positions, tokens, seen_before = (
        values[order] for values in (positions, shingles["key"], shingles["later"])
    )
    starts, ends = _find_dense_spans(positions, similarity)
    span_positions = ranges(starts, ends - starts)
    shingle_idx = np.searchsorted(positions, span_positions)
    is_repeated = positions[shingle_idx] == span_positions
    rows, counts = np.unique(starts // ROW_STRIDE, return_counts=True)
    offsets = counts_to_offsets(ends - starts)[counts_to_offsets(counts)]
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "stretches": to_list_array(
                counts,
                pa.StructArray.from_arrays(
                    [starts % ROW_STRIDE, ends % ROW_STRIDE], ["first", "after"]
                ),
            ),
            "tokens": _slices_to_binary(
                np.where(is_repeated, tokens[shingle_idx], MASKED_TOKEN),
                offsets[:-1],
                np.diff(offsets),
            ),
            "earlier": _slices_to_binary(
                is_repeated & seen_before[shingle_idx], offsets[:-1], np.diff(offsets)
            ),
        }
    )


def extract_window_contexts(
    batch: pa.RecordBatch, similarity: "PassageSimilarity"
) -> Iterator[pa.RecordBatch]:
    """Yield the hot-key `windows` inside each document's spans as candidates, with a `digest` of their context.

    A window is also yielded as a probe if it lies among enough previously seen shingles and has an unresolved word,
    meaning one not yet in the `cut` ranges. The `open` column flags those words.
    """

    def build_contexts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, dict]:
        in_span = _is_within_intervals(centres, starts, ends)
        centre = centres[in_span]
        span_idx = np.searchsorted(starts, centre, "right") - 1
        row = centre // ROW_STRIDE
        context_start = np.maximum(centre - similarity.reach, starts[span_idx])
        return context_start, {
            "key": keys[in_span],
            "doc_id": batch["doc_id"].take(row),
            "centre": centre % ROW_STRIDE,
            "first": context_start % ROW_STRIDE,
            "offset": np.searchsorted(positions, context_start)
            - np.searchsorted(positions, row * ROW_STRIDE),
            "length": np.minimum(centre + similarity.reach + 1, ends[span_idx])
            - context_start,
            "digest": pa.nulls(len(context_start), pa.int64()),
            "open": pa.nulls(len(context_start), pa.binary()),
        }

    centres, _, _, keys, is_hot = flatten_windows(batch["windows"])
    centres, keys = centres[is_hot], keys[is_hot]
    starts, ends = _flatten_positions(batch["stretches"], ("first", "after"))
    positions = ranges(starts, ends - starts)
    tail_words = similarity.shingle_words - 1
    context_start, candidates = build_contexts(starts, ends)
    digests = _polynomial_hashes(
        _joined(batch["tokens"], np.uint64)[0],
        np.searchsorted(positions, context_start),
        candidates["length"],
    )
    yield pa.record_batch(candidates | {"digest": digests})

    starts, ends = _find_dense_spans(
        positions[_joined(batch["earlier"], np.bool_)[0]], similarity
    )
    context_start, probes = build_contexts(starts, ends)
    word_positions = _expand_intervals(starts, ends + tail_words)
    is_unresolved = ~is_within_removed_ranges(
        batch["cut"], *np.divmod(word_positions, ROW_STRIDE), 1
    )
    word_idx = np.searchsorted(word_positions, context_start)
    n_words = probes["length"] + tail_words
    cum_unresolved = counts_to_offsets(is_unresolved)
    has_unresolved = cum_unresolved[word_idx + n_words] > cum_unresolved[word_idx]
    probe_batch = pa.record_batch(probes).filter(has_unresolved).drop_columns("open")
    yield probe_batch.append_column(
        "open",
        _slices_to_binary(
            is_unresolved, word_idx[has_unresolved], n_words[has_unresolved]
        ),
    )


def with_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode `windows` to one row per window, each with its slice of the document's `tokens`."""
    windows = batch["windows"].flatten()
    row = counts_to_run_ids(batch["windows"].value_lengths().to_numpy())
    tokens, counts = _joined(batch["tokens"], np.uint64)
    offset, length = (np.asarray(windows.field(name)) for name in ("offset", "length"))
    token_slices = _slices_to_binary(
        tokens, counts_to_offsets(counts)[row] + offset, length
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(row), "window": windows, "tokens": token_slices}
    )


def match_tiles(
    tiles: pa.RecordBatch, similarity: "PassageSimilarity"
) -> Iterator[tuple]:
    """Yield similar word ranges of probes and earlier candidates, enough to cover every matchable unresolved word.

    Each tile must be complete and sorted in corpus order, with a window's probe row before its candidate row.
    """

    def to_word_range(window: int, shingles: range) -> tuple[int, int, int]:
        return (
            doc_id[window],
            starts[window] + shingles.start,
            starts[window] + shingles.stop + tail_words,
        )

    def get_comparable_tokens(window: int) -> list:
        return [
            object() if token == MASKED_TOKEN else token
            for token in tokens[window, : lengths[window]].tolist()
        ]

    def has_unresolved_word(probe: int, shingles: range) -> bool:
        return is_unresolved[probe, shingles.start : shingles.stop + tail_words].any()

    tail_words = similarity.shingle_words - 1
    thresholds = (similarity.span, similarity.percent, similarity.max_gap)
    doc_id, starts = (np.asarray(tiles[name]).tolist() for name in ("doc_id", "first"))
    tokens, lengths = _to_padded_matrix(
        tiles["tokens"], np.uint64, 2 * similarity.reach + 1
    )
    is_unresolved, n_words = _to_padded_matrix(
        tiles["open"].fill_null(b""), np.bool_, tokens.shape[1] + tail_words
    )
    tile_id = counts_to_run_ids(
        np.diff(
            run_starts(*(np.asarray(tiles[name]) for name in TILE_KEY)),
            append=len(tiles),
        )
    )
    pairs = _find_candidate_pairs(
        tile_id, np.asarray(doc_id), n_words == 0, tokens, is_unresolved, similarity
    )
    for probe, candidate, coverable in pairs:
        separation = (
            starts[probe] - starts[candidate] - tail_words
            if doc_id[probe] == doc_id[candidate]
            else int(lengths[candidate])
        )
        if not (is_unresolved[probe] & coverable)[
            max(similarity.span - separation, 0) :
        ].any():
            continue
        needs_match = partial(has_unresolved_word, probe)
        for probe_range, candidate_range in passages_apart(
            get_comparable_tokens(probe),
            get_comparable_tokens(candidate),
            separation,
            *thresholds,
            needs_match,
        ):
            if needs_match(probe_range):
                is_unresolved[
                    probe, probe_range.start : probe_range.stop + tail_words
                ] = False
                yield *to_word_range(probe, probe_range), *to_word_range(
                    candidate, candidate_range
                )


def _find_candidate_pairs(
    tile_id: np.ndarray,
    doc_id: np.ndarray,
    is_candidate: np.ndarray,
    tokens: np.ndarray,
    is_unresolved: np.ndarray,
    similarity: "PassageSimilarity",
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (probe, candidate, coverable words) for each earlier candidate that may cover an unresolved word.

    A probe's candidates are yielded in order. Words the caller resolves during iteration are ignored in later blocks.
    """
    is_masked = tokens == MASKED_TOKEN
    ids = np.zeros(tokens.shape, np.int64)
    ids[~is_masked] = (
        pd.factorize(
            (tokens + tile_id.view(np.uint64)[:, None] * GOLDEN_GAMMA)[~is_masked]
        )[0]
        + 1
    )
    is_first = _first_occurrences_per_row(ids) | is_masked
    n_ids = ids.max() + 1
    candidates = np.flatnonzero(is_candidate)
    probes = np.flatnonzero(~is_candidate)
    n_preceding = counts_to_offsets(is_candidate)[:-1]
    tile_offset = n_preceding[np.searchsorted(tile_id, tile_id)]
    rank = n_preceding - tile_offset
    all_distinct = is_first.all(axis=1)
    for block_start in range(0, rank[probes].max(initial=0), BLOCK_MEMBERS):
        probes = probes[
            (rank[probes] > block_start) & is_unresolved[probes].any(axis=1)
        ]
        block = candidates[
            (rank[candidates] >= block_start)
            & (rank[candidates] < block_start + BLOCK_MEMBERS)
        ]
        id_to_entry, bitmasks, positions = _index(
            ids[block],
            is_first[block] & ~is_masked[block],
            rank[block] - block_start,
            n_ids,
        )
        for start in range(0, len(probes), BLOCK_STRAYS):
            probe_block = probes[start : start + BLOCK_STRAYS]
            entries = id_to_entry[ids[probe_block]]
            row, bit = _filter_by_overlap(
                bitmasks[entries],
                is_first[probe_block],
                is_unresolved[probe_block],
                similarity,
            )
            is_earlier = block_start + bit < rank[probe_block[row]]
            row, bit = row[is_earlier], bit[is_earlier]
            probe = probe_block[row]
            candidate = candidates[tile_offset[probe] + block_start + bit]
            match_positions = positions.take(
                (entries * BLOCK_MEMBERS)[row] + bit[:, None]
            )
            use_exact = (
                all_distinct[probe]
                & all_distinct[candidate]
                & (doc_id[probe] != doc_id[candidate])
            )
            coverable = np.empty((len(probe), is_unresolved.shape[1]), bool)
            coverable[use_exact] = _covered_words(
                match_positions[use_exact], similarity
            )
            approx_probes = probe[~use_exact]
            approx_candidates = candidate[~use_exact]
            coverable[~use_exact] = _coverable_words(
                ids[approx_probes],
                is_first[approx_probes],
                match_positions[~use_exact],
                all_distinct[approx_candidates],
                similarity,
            )
            may_resolve = (coverable & is_unresolved[probe]).any(axis=1)
            yield from zip(
                probe[may_resolve], candidate[may_resolve], coverable[may_resolve]
            )


def _index(
    ids: np.ndarray, is_indexed: np.ndarray, candidate_bits: np.ndarray, n_ids: int
) -> tuple[np.ndarray, ...]:
    """Build an inverted index of the shingle ids in a block of candidates.

    Returns each id's entry and, per entry, a bitmask of the candidates containing it and its position in each, or -1.
    """
    candidate, pos = np.nonzero(is_indexed)
    indexed_ids = ids[is_indexed]
    id_to_entry = np.zeros(n_ids, np.int64)
    bit = candidate_bits[candidate]
    id_to_entry[indexed_ids] = 1
    distinct_ids = np.flatnonzero(id_to_entry)
    id_to_entry[distinct_ids] = np.arange(1, len(distinct_ids) + 1)
    bitmasks = np.zeros(len(distinct_ids) + 1, np.uint64)
    np.add.at(bitmasks, id_to_entry[indexed_ids], np.uint64(1) << bit.view(np.uint64))
    positions = np.full(
        len(bitmasks) * BLOCK_MEMBERS, -1, np.min_scalar_type(-ids.shape[1] - 1)
    )
    positions[id_to_entry[indexed_ids] * BLOCK_MEMBERS + bit] = pos
    return id_to_entry, bitmasks, positions


def _filter_by_overlap(
    bitmasks: np.ndarray,
    is_first: np.ndarray,
    is_unresolved: np.ndarray,
    similarity: "PassageSimilarity",
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe row, candidate bit) pairs that overlap enough to possibly contain a similar passage.

    `bitmasks` flags the candidates that contain each probe shingle. A candidate must share enough distinct shingles,
    including one at or beyond each end of a minimum-length passage that has an unresolved word.
    """
    has_unresolved = _moving_sums(is_unresolved, similarity.min_words) > 0
    prefix_or = np.bitwise_or.accumulate(bitmasks[:, : has_unresolved.shape[1]], axis=1)
    suffix_or = np.bitwise_or.accumulate(
        bitmasks[:, ::-1][:, : has_unresolved.shape[1]], axis=1
    )[:, ::-1]
    spanning_mask = np.bitwise_or.reduce(
        (prefix_or & suffix_or) * has_unresolved, axis=1
    )
    rows = np.flatnonzero(spanning_mask)
    min_distinct = _moving_sums(is_first[rows], similarity.span).min(
        axis=1, where=has_unresolved[rows], initial=similarity.span
    )
    n_shared = _bits(bitmasks[rows] * is_first[rows]).sum(
        axis=1, dtype=np.min_scalar_type(bitmasks.shape[1])
    )
    meets_threshold = (
        100 * n_shared.astype(np.int32) >= similarity.percent * min_distinct[:, None]
    )
    row, bit = np.nonzero(_bits(spanning_mask[rows]) & meets_threshold)
    return rows[row], bit


def _coverable_words(
    probe_ids: np.ndarray,
    is_first: np.ndarray,
    match_positions: np.ndarray,
    all_distinct: np.ndarray,
    similarity: "PassageSimilarity",
) -> np.ndarray:
    """For each pair, flag the probe words inside a long enough span of mostly matched shingles with no wide gap.

    `match_positions` gives the position of each of `probe_ids` in the candidate. If the candidate's shingles are
    `all_distinct`, those between the ends of a span count too. Repeated shingles are never penalised, so the result
    is an upper bound with no false negatives.
    """
    span = similarity.span
    percent = similarity.percent
    max_gap = similarity.max_gap
    width = probe_ids.shape[1]
    is_matched = match_positions >= 0
    candidate_cost = percent * all_distinct[:, None]
    match_score = 100 - percent + candidate_cost
    scores = np.where(
        is_matched,
        match_score * (np.diff(probe_ids, prepend=-1) != 0),
        -percent * is_first,
    )
    scores[_moving_sums(is_matched, max_gap + 1, max_gap)[:, :width] == 0] = (
        -200 * width
    )
    cum_score = np.cumsum(scores, axis=1) - candidate_cost * match_positions
    sentinel = np.iinfo(np.int64).max
    prefix_min = np.minimum.accumulate(
        np.where(is_matched, cum_score - (100 - percent), sentinel)[
            :, : width - span + 1
        ],
        axis=1,
    )
    suffix_max = np.maximum.accumulate(
        np.where(is_matched, cum_score, -sentinel)[:, span - 1 :][:, ::-1], axis=1
    )[:, ::-1]
    return (
        _moving_sums(
            prefix_min <= suffix_max, similarity.min_words, similarity.min_words - 1
        )
        > 0
    )


def _covered_words(
    match_positions: np.ndarray, similarity: "PassageSimilarity"
) -> np.ndarray:
    """Flag exactly the probe words that `similar_passages` covers, for pairs where neither side repeats a shingle.

    Matching runs are grouped and then split at their widest gaps, vectorised across all pairs.
    """
    width = match_positions.shape[1]
    tail_words = similarity.shingle_words - 1
    is_run_start = match_positions >= 0
    is_run_end = match_positions >= 0
    continues_run = is_run_start[:, :-1] & (
        match_positions[:, 1:] == match_positions[:, :-1] + 1
    )
    is_run_start[:, 1:] &= ~continues_run
    is_run_end[:, :-1] &= ~continues_run
    flat_idx = np.flatnonzero(is_run_start)
    (pair, probe_pos), candidate_pos, length = (
        np.divmod(flat_idx, width),
        match_positions.take(flat_idx),
        np.flatnonzero(is_run_end) + 1 - flat_idx,
    )
    gap = np.maximum(
        probe_pos - np.roll(probe_pos + length, 1),
        candidate_pos - np.roll(candidate_pos + length, 1),
    )
    is_group_start = (np.diff(pair, prepend=-1) != 0) | (gap > similarity.max_gap)
    runs = np.stack((pair, probe_pos, candidate_pos, length, gap))
    coverage_deltas = np.zeros((len(match_positions), width + tail_words + 1), np.int16)
    while runs.size:
        pair, probe_pos, candidate_pos, length, gap = runs
        group_starts = np.flatnonzero(is_group_start)
        group = np.cumsum(is_group_start) - 1
        start = probe_pos[group_starts]
        stop = np.maximum.reduceat(probe_pos + length, group_starts)
        probe_len = stop - start
        n_shared = np.add.reduceat(length, group_starts)
        candidate_len = np.maximum.reduceat(
            candidate_pos + length, group_starts
        ) - np.minimum.reduceat(candidate_pos, group_starts)
        is_similar = np.minimum(probe_len, candidate_len) >= similarity.span
        is_similar &= 100 * n_shared >= similarity.percent * (
            probe_len + candidate_len - n_shared
        )
        coverage_deltas[pair[group_starts[is_similar]], start[is_similar]] += 1
        coverage_deltas[
            pair[group_starts[is_similar]], stop[is_similar] + tail_words
        ] -= 1
        split_priority = np.where(is_group_start, 0, (gap + 1) * width - probe_pos)
        max_priority = np.maximum.reduceat(split_priority, group_starts)
        needs_split = (
            ~is_similar & (probe_len >= similarity.span) & (max_priority > 0)
        )[group]
        runs = runs.compress(needs_split, axis=1)
        is_group_start = (is_group_start | (split_priority == max_priority[group]))[
            needs_split
        ]
    return np.cumsum(coverage_deltas[:, :-1], axis=1, dtype=np.int16) > 0


def _moving_sums(flags: np.ndarray, size: int, padding: int = 0) -> np.ndarray:
    """Return rolling sums of `size` consecutive flags per row, after adding `padding` zeros at both ends."""
    sums = np.zeros((len(flags), flags.shape[1] + 2 * padding + 1), np.int32)
    sums[:, padding + 1 : padding + 1 + flags.shape[1]] = flags
    np.cumsum(sums, axis=1, out=sums)
    return sums[:, size:] - sums[:, :-size]


def _bits(bitmasks: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        bitmasks.astype("<u8")[..., None].view(np.uint8), axis=-1, bitorder="little"
    )


def _first_occurrences_per_row(ids: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(ids * ROW_STRIDE + np.arange(ids.shape[1]), axis=1)
    is_first = np.empty(ids.shape, bool)
    np.put_along_axis(
        is_first,
        sorted_keys & (ROW_STRIDE - 1),
        np.diff(sorted_keys // ROW_STRIDE, prepend=-1) != 0,
        axis=1,
    )
    return is_first


def _polynomial_hashes(
    tokens: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of the `counts` tokens from each start."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(tokens), base)) for base in (GOLDEN_GAMMA, inverse)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens * powers))
    return (
        (prefix_sums[starts + counts] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def _slices_to_binary(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Serialise the `counts` values from each start into a binary column, one slice per row."""
    data = values.tobytes()
    bounds = np.stack((starts, starts + counts)) * values.itemsize
    return pa.array(
        [data[start:end] for start, end in zip(*bounds.tolist())], pa.binary()
    )


def _joined(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into one flat array, and return it with the value count per row."""
    buffers = column.to_pylist()
    return (
        np.frombuffer(b"".join(buffers), dtype),
        np.fromiter(map(len, buffers), np.int64) // np.dtype(dtype).itemsize,
    )


def _to_padded_matrix(
    column: pa.Array, dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a matrix zero-padded to `width`, and return it with the value count per row."""
    values, counts = _joined(column, dtype)
    matrix = np.zeros((len(counts), width), dtype)
    matrix[np.arange(width) < counts[:, None]] = values
    return matrix, counts


def _find_dense_spans(
    positions: np.ndarray, similarity: "PassageSimilarity"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged spans between packed `positions` that are long and dense enough to contain a passage."""
    segment_id = np.cumsum(
        np.diff(positions, prepend=positions[:1]) > similarity.max_gap + 1
    )
    cum_score = (
        100 * np.arange(len(positions))
        - similarity.percent * (positions % ROW_STRIDE)
        - segment_id * (100 * ROW_STRIDE)
    )
    suffix_max = np.maximum.accumulate(cum_score[::-1])[::-1]
    ends = (
        positions[
            np.searchsorted(-suffix_max, 100 - similarity.percent - cum_score, "right")
            - 1
        ]
        + 1
    )
    long_enough = ends - positions >= similarity.span
    return _merge_intervals(positions[long_enough], ends[long_enough])


def _flatten_positions(
    column: pa.Array, field_names: tuple[str, ...]
) -> list[np.ndarray]:
    """Flatten the given fields of an array-of-structs column into packed positions, sorted by the first field."""
    structs = column.flatten()
    row_offset = (
        counts_to_run_ids(column.value_lengths().fill_null(0).to_numpy()) * ROW_STRIDE
    )
    fields = [row_offset + np.asarray(structs.field(name)) for name in field_names]
    order = np.argsort(fields[0])
    return [field[order] for field in fields]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    gap_idx = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gap_idx + 1]), np.append(
        ends[gap_idx], ends[-1:]
    )


def _expand_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    starts, ends = _merge_intervals(starts, ends)
    return ranges(starts, ends - starts)


def _is_within_intervals(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.searchsorted(starts, positions, "right") > np.searchsorted(
        ends, positions, "right"
    )
