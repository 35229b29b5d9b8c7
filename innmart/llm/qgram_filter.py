"""Approximate passage search: a q-gram filter over diagonal bands, followed by banded alignment.

A passage of `n` characters that occurs with at most `e` edits shares at least `n + 1 - q * (e + 1)` q-grams with
that occurrence, all on `e + 1` adjacent diagonals (the q-gram lemma; Rasmussen, Stoye and Myers, "Efficient q-gram
filters for finding all epsilon-matches over a given length", 2006). Bands overlap by half and a half band is wider
than `e`, so some band contains all of them and the filter has no false negatives. The threshold is applied to a
sliding window along each band, so a passage may start at any character of its item.
"""

from dataclasses import dataclass

import numpy as np

from innmart.llm.arrays import counts_to_offsets, counts_to_run_ids, ranges, run_starts

# Text with more q-gram hits than this is split in half and searched recursively, to bound memory.
MAX_HITS = 1 << 20
# Number of candidate regions aligned per vectorized batch.
ALIGNMENT_BATCH_SIZE = 4096
# Passages that start within this many characters are prefiltered as a group by aligning their overlap.
GROUP_CHARS = 32
# Knuth's multiplier for 32-bit hashing.
HASH_MULTIPLIER = np.uint32(2654435761)
BAND_BITS = 32


@dataclass(frozen=True)
class MatchTolerance:
    """Items are split into passages of `passage_chars` every `stride` characters; a shorter item is one passage.

    A match may differ by `edit_percent` of the passage length, capped so that at least one q-gram stays intact.
    With a `stride` over 1, only leaks of at least `passage_chars + stride - 1` characters always contain a passage.
    """

    passage_chars: int = 64
    stride: int = 1
    edit_percent: int = 10
    q: int = 8

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)


def normalise(text: str) -> str:
    """Lowercase the text and collapse whitespace to single spaces."""
    return " ".join(text.lower().split())


class PassageIndex:
    """An inverted index from q-grams to their positions in the concatenated items."""

    def __init__(self, items: list[str], tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.half_band = int(tolerance.edits(np.array(tolerance.passage_chars))) + 1
        self.margin = tolerance.passage_chars + 3 * self.half_band
        texts = [normalise(item) for item in items]
        lengths = np.array([len(text) for text in texts], np.int64)
        self.codes = _code_points("".join(texts) + "\t" * tolerance.passage_chars)
        offsets = counts_to_offsets(lengths)[:-1]

        max_start = np.maximum(lengths - tolerance.passage_chars, 0)
        self.n_passages = np.where(
            lengths >= tolerance.q, -(-max_start // tolerance.stride) + 1, 0
        )
        self.item = counts_to_run_ids(self.n_passages)
        self.start = offsets[self.item] + np.minimum(
            ranges(0, self.n_passages) * tolerance.stride, max_start[self.item]
        )
        passage_lengths = np.minimum(lengths, tolerance.passage_chars)
        self.length = passage_lengths[self.item]
        self.end = self.start + self.length
        self.needed = (
            passage_lengths + 1 - tolerance.q * (tolerance.edits(passage_lengths) + 1)
        )

        n_grams = np.maximum(lengths - tolerance.q + 1, 0)
        positions = ranges(offsets, n_grams)
        grams = _hash_qgrams(self.codes, tolerance.q)[positions]
        order = np.argsort(grams)
        self.gram = grams[order]
        self.gram_place = positions[order]
        self.gram_item = counts_to_run_ids(n_grams)[order]
        self.slot_shift = 32 - min(max(8 * len(grams), 1).bit_length(), 22)
        slot_counts = np.bincount(
            self.gram >> self.slot_shift, minlength=1 << (32 - self.slot_shift)
        )
        self.slot_bounds = counts_to_offsets(slot_counts).astype(np.int32)
        self.slot_filled = slot_counts > 0

    def search(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, passage index and minimum edit distance of each match, sorted by text and passage."""
        normalised = [normalise(text) for text in texts]
        codes = _code_points(("\n" * self.margin).join(["", *normalised, ""]))
        passage, band, hit_pos = self._regions(_hash_qgrams(codes, self.tolerance.q), 0)
        is_candidate = self._common_part_is_close(codes, passage, band)
        passage = passage[is_candidate]
        band = band[is_candidate]
        hit_pos = hit_pos[is_candidate]
        edits = self._edits(codes, self.start[passage], self.length[passage], band)
        text = np.searchsorted(
            np.cumsum([len(doc) + self.margin for doc in normalised]), hit_pos, "right"
        )
        matches = np.flatnonzero(edits <= self.tolerance.edits(self.length[passage]))
        matches = matches[np.lexsort((edits[matches], passage[matches], text[matches]))]
        best = matches[run_starts(text[matches], passage[matches])]
        return text[best], passage[best], edits[best]

    def _regions(self, grams: np.ndarray, offset: int) -> np.ndarray:
        """Return regions that meet the q-gram threshold as three rows: passage, band and text position of one hit."""
        slots = grams >> self.slot_shift
        text_pos = np.flatnonzero(self.slot_filled[slots])
        first = self.slot_bounds[slots[text_pos]]
        counts = self.slot_bounds[slots[text_pos] + 1] - first
        if counts.sum() > MAX_HITS and len(grams) > 4 * self.margin:
            middle = len(grams) // 2
            halves = (grams[: middle + self.margin], offset), (
                grams[middle:],
                offset + middle,
            )
            return np.hstack([self._regions(*half) for half in halves])
        text_pos = np.repeat(text_pos, counts)
        entry = ranges(first, counts)
        equal = np.flatnonzero(grams[text_pos] == self.gram[entry])
        text_pos = text_pos[equal] + offset
        item_pos = self.gram_place[entry[equal]]
        item = self.gram_item[entry[equal]]
        half = (text_pos - item_pos + len(self.codes)) // self.half_band + 1

        bands, hits = _find_dense_bands(item, half, self.needed[item])
        hits = hits[np.lexsort((item_pos[hits], bands))]
        text_pos = text_pos[hits]
        item_pos = item_pos[hits]
        last = np.arange(len(hits)) + self.needed[item[hits]] - 1
        # A passage meets the threshold if it spans from its first hit in the band to the last required hit.
        first = np.flatnonzero(np.append(bands, -1).take(last, mode="clip") == bands)
        prev_pos = np.where(
            np.diff(bands, prepend=-1)[first] == 0, item_pos[first - 1], -1
        )
        lower, upper = np.searchsorted(self.start, (prev_pos, item_pos[first]), "right")
        lower = np.maximum(
            lower, np.searchsorted(self.end, item_pos[last[first]] + self.tolerance.q)
        )
        n_passages = np.maximum(upper - lower, 0)
        first = np.repeat(first, n_passages)
        return np.stack(
            [
                ranges(lower, n_passages),
                bands[first] % (1 << BAND_BITS),
                text_pos[first],
            ]
        )

    def _common_part_is_close(
        self, codes: np.ndarray, passage: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Check, for each passage, that the overlap of its group aligns within the edit limit of a full passage."""
        groups = run_starts(
            band, self.item[passage], self.start[passage] // GROUP_CHARS
        )
        start = np.maximum.reduceat(self.start[passage], groups)
        end = np.minimum.reduceat(self.end[passage], groups)
        edits = self._edits(codes, start, end - start, band[groups])
        within_tolerance = edits <= self.tolerance.edits(self.length[passage[groups]])
        return np.repeat(within_tolerance, np.diff(groups, append=len(passage)))

    def _edits(
        self, codes: np.ndarray, start: np.ndarray, length: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        edits = np.zeros(len(start), np.int64)
        for batch_start in range(0, len(start), ALIGNMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + ALIGNMENT_BATCH_SIZE)
            edits[batch] = self._align(codes, start[batch], length[batch], band[batch])
        return edits

    def _align(
        self, codes: np.ndarray, start: np.ndarray, length: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Return the banded edit distance between each item substring and its best match in the text.

        The preceding half band is included, because a match may extend into it without sharing a q-gram there.
        """
        width = 3 * self.half_band
        text_start = start + (band - 2) * self.half_band - len(self.codes)
        text = codes.take(text_start + np.arange(self.margin)[:, None], mode="clip")
        costs = np.zeros((width, len(start)), np.int16)
        distances = np.zeros(len(start), np.int64)
        for row in range(length.max()):
            next_costs = costs + (text[row : row + width] != self.codes[start + row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for diagonal in range(1, width):
                np.minimum(
                    next_costs[diagonal],
                    next_costs[diagonal - 1] + 1,
                    out=next_costs[diagonal],
                )
            costs = next_costs
            finished = np.flatnonzero(length == row + 1)
            distances[finished] = costs[:, finished].min(axis=0)
        return distances


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at every position. Collisions only add false positives, which alignment then rejects."""
    grams = np.zeros(len(codes) - q + 1, np.uint32)
    for offset in range(q):
        grams += codes[offset : offset + len(grams)]
        grams *= HASH_MULTIPLIER
    return grams


def _find_dense_bands(
    group: np.ndarray, half_band: np.ndarray, min_hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (group, band) keys with at least `min_hits` hits, repeated once per hit, and the hit indices.

    Band `b` consists of half bands `b` and `b + 1`. A band with an empty first half is covered by the next band.
    """
    keys = group << BAND_BITS | half_band
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    counts[:-1] += np.where(np.diff(keys[starts]) == 1, counts[1:], 0)
    is_dense = counts >= min_hits[order[starts]]
    return (
        np.repeat(keys[starts[is_dense]], counts[is_dense]),
        order[ranges(starts[is_dense], counts[is_dense])],
    )
