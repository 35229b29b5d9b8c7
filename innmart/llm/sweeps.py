"""Candidate generation: merge the matches between documents and their sources into pairs of word ranges to compare.

A match is a record with a `doc_id` and a position `at`, plus the corresponding `source_`-prefixed fields.
"""

from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from innmart.llm.arrays import counts_to_run_ids, run_starts

if TYPE_CHECKING:
    from innmart.llm.passage_dedup import PassageSimilarity

# Column prefixes for the two word ranges of a candidate: one in the document and one in its earlier source.
SIDE_PREFIXES = ("", "source_")


def agreeing_runs(
    matches: np.ndarray, similarity: "PassageSimilarity"
) -> pa.RecordBatch:
    """Return the runs of matched windows in which enough consecutive matches share a common subsequence.

    Matches are checked both in position order and grouped by rarity (the `crowded` flag).
    """
    matches = _sort_matches(
        matches.compress(matches["doc_id"] > matches["source_doc_id"])
    )
    has_subsequence = _has_common_subsequence(matches, similarity)
    rarity_order = np.argsort(
        2 * _document_pair_ids(matches) + matches["crowded"], kind="stable"
    )
    has_subsequence[rarity_order] |= _has_common_subsequence(
        matches.take(rarity_order), similarity
    )
    starts = _find_run_starts(matches, 2 * similarity.span)
    candidates = _build_candidates(
        matches, starts, similarity.span - 1, similarity.min_words
    )
    return candidates.filter(np.logical_or.reduceat(has_subsequence, starts))


def equal_runs(matches: np.ndarray, similarity: "PassageSimilarity") -> pa.RecordBatch:
    """Return the runs of matched minimum-length subsequences that start after their source ends."""
    after_source = matches["at"] - matches["source_at"] >= similarity.min_words
    matches = _sort_matches(
        matches.compress((matches["doc_id"] > matches["source_doc_id"]) | after_source)
    )
    return _build_candidates(
        matches, _find_run_starts(matches, similarity.span), 0, similarity.min_words
    )


def _sort_matches(matches: np.ndarray) -> np.ndarray:
    return matches.take(
        np.lexsort(
            [matches[name].copy() for name in ("key", "at", "source_doc_id", "doc_id")]
        )
    )


def _document_pair_ids(matches: np.ndarray) -> np.ndarray:
    """Return a sequential id for the document pair of each match. The matches must be sorted."""
    return counts_to_run_ids(
        np.diff(
            run_starts(matches["doc_id"], matches["source_doc_id"]), append=len(matches)
        )
    )


def _has_common_subsequence(
    matches: np.ndarray, similarity: "PassageSimilarity"
) -> np.ndarray:
    """Check whether each match and the preceding `min_hashes - 1` share a common subsequence on both sides."""

    def stack_lags(name: str) -> np.ndarray:
        return np.stack(
            [np.roll(matches[name], lag) for lag in range(similarity.min_hashes)]
        )

    pair_ids = _document_pair_ids(matches)
    is_valid = (
        np.arange(len(pair_ids)) - np.searchsorted(pair_ids, pair_ids) + 1
        >= similarity.min_hashes
    )
    for side in SIDE_PREFIXES:
        left = stack_lags(f"{side}left").max(axis=0)
        right = stack_lags(f"{side}right").min(axis=0)
        centres = stack_lags(f"{side}at")
        is_valid &= ((left <= centres) & (centres <= right)).all(axis=0) & (
            right - left + 1 >= similarity.span
        )
    return is_valid


def _find_run_starts(matches: np.ndarray, max_gap: int) -> np.ndarray:
    """Return the indices where a run starts: at each new document pair, or after a gap over `max_gap` on any side."""
    is_start = np.diff(_document_pair_ids(matches), prepend=-1) != 0
    for side in SIDE_PREFIXES:
        is_start[1:] |= np.abs(np.diff(matches[f"{side}at"])) > max_gap
    return np.flatnonzero(is_start)


def _build_candidates(
    matches: np.ndarray, starts: np.ndarray, pad_before: int, pad_after: int
) -> pa.RecordBatch:
    columns = {}
    for side in SIDE_PREFIXES:
        positions = matches[f"{side}at"].astype(np.int64)
        columns[f"{side}doc_id"] = matches[f"{side}doc_id"][starts]
        columns[f"{side}first"] = np.maximum(
            np.minimum.reduceat(positions, starts) - pad_before, 0
        )
        columns[f"{side}after"] = np.maximum.reduceat(positions, starts) + pad_after
    return pa.record_batch(columns)
