"""Compact windows over token sequences, and exact verification of the candidate passages they identify.

In the Cartesian tree of a text's token hashes, a node's subtree spans all surrounding positions that have no smaller
hash. Every subsequence within that span that includes the node has the node's min-hash, so one window (left, centre,
right) represents them all. See Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language
model memorization evaluation" (2023).
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np

from innmart.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    counts_to_run_ids,
    ranges,
    run_starts,
    mix64,
)

# A window's key is its token's hash with the hash function index packed into the low bits.
HASH_FUNCTION_BITS = 5
POSITION_MASK = np.uint64(0xFFFFFFFF)


class TokenSequences:
    """Concatenated tokens of several texts, for searching subsequences of at least `span` tokens."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, span: int):
        self.tokens = tokens
        self.bounds = counts_to_offsets(counts)
        self.span = span
        n_starts = np.maximum(counts - span + 1, 0)
        self.starts = ranges(self.bounds[:-1], n_starts)
        self.text = counts_to_run_ids(n_starts)

    def minima(self, hash_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min-hash and its first position for the `span`-token subsequence at each of `starts`."""
        multiplier = mix64(np.array([hash_index + 1], np.uint64)) | 1
        packed_min = (self.tokens * multiplier) & ~POSITION_MASK | np.arange(
            len(self.tokens), dtype=np.uint64
        )
        width = 1
        while width < self.span:
            step = min(width, self.span - width)
            packed_min = np.minimum(packed_min[:-step], packed_min[step:])
            width = width + step
        packed_min = packed_min[self.starts]
        return packed_min >> 32, (packed_min & POSITION_MASK).view(np.int64)

    def keys(self, hash_index: int, centres: np.ndarray) -> np.ndarray:
        return (
            self.tokens[centres] << HASH_FUNCTION_BITS | np.uint64(hash_index)
        ).view(np.int64)

    def windows(self, hash_index: int) -> dict[str, np.ndarray]:
        """Return `text`, `key`, `left`, `centre` and `right` for the nodes whose subtrees span at least `span` tokens.

        These nodes are the minima of the `span`-token subsequences. The set includes all their ancestors, so the tree
        is built from them alone. Consecutive minima with the same token collapse into one node, which is emitted
        twice: centred on the first occurrence and on the last.
        """
        hashes, centres = self.minima(hash_index)
        node_starts = run_starts(self.text, hashes)
        text, hashes, centre = (
            self.text[node_starts],
            hashes[node_starts],
            centres[node_starts],
        )
        last_centre = centres[np.append(node_starts, len(centres))[1:] - 1]
        prev_smaller, next_smaller = (
            _nearest_smaller(hashes, text, direction) for direction in (-1, 1)
        )
        left = np.where(
            prev_smaller < 0, self.bounds[text], last_centre[prev_smaller] + 1
        )
        right = (
            np.where(next_smaller < 0, self.bounds[text + 1], centre[next_smaller]) - 1
        )
        repeated = np.flatnonzero(last_centre > centre)
        node = np.append(np.arange(len(text)), repeated)
        centre = np.append(centre, last_centre[repeated])
        text_offset = self.bounds[text[node]]
        positions = {
            "left": left[node] - text_offset,
            "centre": centre - text_offset,
            "right": right[node] - text_offset,
        }
        return {"text": text[node], "key": self.keys(hash_index, centre), **positions}

    def fingerprints(self, starts: np.ndarray, words_per_token: int) -> np.ndarray:
        """Hash the `span`-token subsequence at each start, using just enough tokens to cover all its words."""
        combined = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, self.span - 1, words_per_token), self.span - 1):
            combined = combined * GOLDEN_GAMMA + self.tokens[starts + offset]
        return combined.view(np.int64)


def _nearest_smaller(
    values: np.ndarray, text: np.ndarray, direction: int
) -> np.ndarray:
    """Find each node's nearest smaller value (its ancestor) in one direction by pointer jumping, or -1 if none."""
    nearest = np.arange(len(values)) + direction
    nearest[np.append(text, -1)[nearest] != text] = -1
    pending = np.flatnonzero(nearest >= 0)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
        pending = pending[nearest[pending] >= 0]
    return nearest


def similar_passages(
    ours: list, theirs: list, span: int, percent: int, max_gap: int
) -> list[tuple[range, range]]:
    """Find pairs of passages of at least `span` tokens whose token sets have a Jaccard similarity of `percent` or more.

    Every run of `span` tokens in `ours` that occurs verbatim in `theirs` is covered by a returned pair.
    """
    runs = _find_common_runs(ours, theirs)
    matches = list(_group_similar_runs(runs, ours, theirs, span, percent, max_gap))
    group_starts = [
        index
        for index in range(len(runs))
        if not index or runs[index][0].start > runs[index - 1][0].stop
    ]
    starts = set()
    for group_start, group_end in zip(group_starts, [*group_starts[1:], len(runs)]):
        starts.update(
            range(runs[group_start][0].start, runs[group_end - 1][0].stop - span + 1)
        )
    starts.difference_update(
        *(range(our_range.start, our_range.stop - span + 1) for our_range, _ in matches)
    )
    ngram_positions = (
        {tuple(theirs[pos : pos + span]): pos for pos in range(len(theirs) - span + 1)}
        if starts
        else {}
    )
    exact_matches = (
        (start, ngram_positions.get(tuple(ours[start : start + span])))
        for start in starts
    )
    return matches + [
        (range(start, start + span), range(pos, pos + span))
        for start, pos in exact_matches
        if pos is not None
    ]


def passages_apart(
    ours: list,
    theirs: list,
    room: int,
    span: int,
    percent: int,
    max_gap: int,
    wanted: Callable[[range], bool] = bool,
) -> Iterator[tuple[range, range]]:
    """Like `similar_passages`, but a passage starting at `ours[n]` may only match within `theirs[: room + n]`.

    This prevents two passages of the same text from overlapping. Ranges of `ours` that fail `wanted` are not retried.
    """
    theirs = theirs[: max(room + len(ours) - span, 0)]
    searched = set()
    for our_range, their_range in similar_passages(
        ours, theirs, span, percent, max_gap
    ):
        if their_range.stop <= room + our_range.start:
            yield our_range, their_range
            continue
        start = max(our_range.start, span - room)
        while (
            len(remaining := range(start, our_range.stop)) >= span
            and remaining not in searched
            and wanted(remaining)
        ):
            searched.add(remaining)
            if (
                min_prefix := _min_prefix_length(
                    ours[start : our_range.stop], theirs, span
                )
            ) is None:
                break
            if room + start < min_prefix:
                start = min_prefix - room
                continue
            matches = similar_passages(
                ours[start : our_range.stop],
                theirs[: room + start],
                span,
                percent,
                max_gap,
            )
            yield from (
                (range(start + passage.start, start + passage.stop), source)
                for passage, source in matches
            )
            if room + start >= len(theirs):
                break
            start += max(
                (
                    passage.stop - span + 1
                    for passage, _ in matches
                    if passage.start == 0
                ),
                default=1,
            )


def _min_prefix_length(ours: list, theirs: list, span: int) -> int | None:
    """Return the shortest prefix length of `theirs` in which tokens shared with `ours` extend over `span`, or None."""
    shared_mask = bytes(map(set(ours).__contains__, theirs))
    return shared_mask.find(1, max(shared_mask.find(1), 0) + span - 1) + 1 or None


def _group_similar_runs(
    runs: list[tuple[range, range]],
    ours: list,
    theirs: list,
    span: int,
    percent: int,
    max_gap: int,
) -> Iterator[tuple[range, range]]:
    """Group runs into passages, splitting at the widest gap until a group is similar enough with no gap over `max_gap`."""
    stack = [runs]
    while stack:
        runs = stack.pop()
        if not runs or runs[-1][0].stop - runs[0][0].start < span:
            continue
        gaps = [
            max(b.start - a.stop, d.start - c.stop)
            for (a, c), (b, d) in zip(runs, runs[1:])
        ]
        widest_gap = max(gaps, default=0)
        if widest_gap <= max_gap:
            our_range = range(runs[0][0].start, runs[-1][0].stop)
            their_range = range(
                min(run.start for _, run in runs), max(run.stop for _, run in runs)
            )
            our_set = set(ours[our_range.start : our_range.stop])
            their_set = set(theirs[their_range.start : their_range.stop])
            n_common = len(our_set & their_set)
            if len(their_range) >= span and 100 * n_common >= percent * (
                len(our_set) + len(their_set) - n_common
            ):
                yield our_range, their_range
                continue
        splits = [index + 1 for index, gap in enumerate(gaps) if gap > max_gap] or [
            gaps.index(widest_gap) + 1
        ]
        stack += [
            runs[start:end] for start, end in zip([0, *splits], [*splits, len(runs)])
        ]


def _find_common_runs(ours: list, theirs: list) -> list[tuple[range, range]]:
    """Greedily match runs of `ours`, each at the next occurrence of its first token in `theirs` (wrapping around)."""
    token_positions = dict(zip(theirs, zip(range(len(theirs)))))
    n_ours = len(ours)
    n_theirs = len(theirs)
    if len(token_positions) < n_theirs:
        token_positions = defaultdict(list)
        for pos, token in enumerate(theirs):
            token_positions[token].append(pos)
    runs, our_pos, their_pos = [], 0, 0
    while our_pos < n_ours:
        if not (occurrences := token_positions.get(ours[our_pos])):
            our_pos += 1
            continue
        start = our_pos
        their_pos = occurrences[bisect_left(occurrences, their_pos) % len(occurrences)]
        while (
            our_pos < n_ours
            and their_pos < n_theirs
            and ours[our_pos] == theirs[their_pos]
        ):
            our_pos, their_pos = our_pos + 1, their_pos + 1
        runs.append(
            (range(start, our_pos), range(their_pos - (our_pos - start), their_pos))
        )
    return runs
