import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from innmart.llm import compact_windows, crowded_windows, passage_dedup
from innmart.llm.arrays import mix64, rebatch_by_key
from innmart.llm.compact_windows import TokenSequences, passages_apart, similar_passages
from innmart.llm.passage_dedup import PassageSimilarity, dedup_passages, find_repeats
from innmart.llm.words import shingles_of
from tests.compare import collect_row_counts
from tests.llm.made_up import (
    documents,
    jaccard,
    random_text,
    replace_words,
    word_shingles,
    words_of,
)


def test_windows_match_cartesian_tree_nodes_with_minimum_span():
    counts, span = np.array([200, 0, 6, 7, 90]), 7
    tokens = mix64(np.arange(1, counts.sum() + 1, dtype=np.uint64))
    hashes = np.split(TokenSequences(tokens, counts, 1).minima(3)[0], np.cumsum(counts))

    def get_tree_nodes(text_index: int, left: int, right: int) -> list[tuple]:
        if right - left + 1 < span:
            return []
        centre = left + hashes[text_index][left : right + 1].argmin()
        return [
            *get_tree_nodes(text_index, left, centre - 1),
            (text_index, left, centre, right),
            *get_tree_nodes(text_index, centre + 1, right),
        ]

    windows = TokenSequences(tokens, counts, span).windows(3)
    assert list(
        zip(*(windows[name] for name in ("text", "left", "centre", "right")))
    ) == [
        node
        for text_index, count in enumerate(counts)
        for node in get_tree_nodes(text_index, 0, count - 1)
    ]


def test_finds_all_exact_duplicates_without_false_positives(spark, as_if_large):
    """Most duplicates are a common preamble plus two more words. The first document with the preamble shares nothing else."""
    rng = random.Random(0)
    preamble = random_text("preamble", 48)
    fragments = [random_text(n, 10 + 7 * n) for n in range(12)]
    texts = [
        f"{random_text((n, 'a'), 30)} {preamble} {random_text(n // 2, 2, 'xyz')} {random_text((n, 'b'), 30)}"
        for n in range(1, 40)
    ]
    texts += [" ".join(rng.choices(fragments, k=4)) for _ in range(25)]
    texts += ["la " * 80 + "la", "ti la " * 5 + "la " * 60 + "ti"]
    duplicates = find_repeats(documents(spark, list(enumerate(texts)))).collect()
    for row in duplicates:
        passage = texts[row.doc_id][row.start : row.end]
        source_passage = texts[row.source_doc_id][row.source_start : row.source_end]
        assert (row.source_doc_id, row.source_end) < (row.doc_id, row.start) and len(
            words_of(passage)
        ) >= 50
        assert jaccard(word_shingles(passage), word_shingles(source_passage)) >= 0.75
    first_occurrences = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        for position in range(len(words) - 49):
            ngram = " ".join(words[position : position + 50])
            if first_occurrences.setdefault(ngram, (doc_id, position + 50)) <= (
                doc_id,
                position,
            ):
                start = sum(len(word) + 1 for word in words[:position])
                assert any(
                    row.doc_id == doc_id and row.start <= start <= row.end - len(ngram)
                    for row in duplicates
                ), ngram


def test_near_duplicates_with_common_preamble_match_brute_force(spark, monkeypatch):
    """The texts are synthetic. The first documents with the preamble share nothing else with the near duplicates."""
    monkeypatch.setattr(passage_dedup, "TILE_STRAYS", 4, raising=False)
    monkeypatch.setattr(passage_dedup, "TILE_MEMBERS", 5, raising=False)
    preamble = random_text("preamble", 48)
    passages = [preamble] * 10 + [f"{preamble} {random_text(n, 7)}" for n in range(12)]
    passages += [
        replace_words(passage, 20 + n, seed=n)
        for n, passage in enumerate(passages[10:])
    ]
    texts = [
        f"{random_text((n, 'a'), 30)} {passage} {random_text((n, 'b'), 30)}"
        for n, passage in enumerate(passages)
    ]
    shingles = [shingles_of(text.encode(), 5) for text in texts]
    expected = {
        (doc_id, word_index)
        for doc_id, doc_shingles in enumerate(shingles)
        for source_shingles in shingles[:doc_id]
        for doc_range, _ in similar_passages(doc_shingles, source_shingles, 46, 75, 20)
        for word_index in range(doc_range.start, doc_range.stop + 4)
    }
    actual = {
        (row.doc_id, word_index)
        for row in find_repeats(documents(spark, list(enumerate(texts)))).collect()
        for word_index in range(
            *(
                len(texts[row.doc_id][:offset].split())
                for offset in (row.start, row.end)
            )
        )
    }
    assert len(actual) == len(expected) == 12 * 55 and actual == expected


def test_dedup_within_document_keeps_first_occurrence(spark):
    """The texts are synthetic. In the last one, a 50-word passage only repeats by overlapping itself."""
    exact, near, tripled, line, short = (
        random_text(n, size) for n, size in enumerate((60, 60, 50, 10, 10))
    )
    cases = [
        (f"{exact} and {exact} end", f"{exact} and  end"),
        (f"{near} and {replace_words(near, 30)} end", f"{near} and  end"),
        (" ".join([tripled] * 3), f"{tripled} "),
        (" ".join([line] * 30), f"{line} " * 5),
        (" ".join([short] * 9), " ".join([short] * 9)),
    ]
    result = dedup_passages(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    ).orderBy("doc_id")
    assert [(row.text, row.has_repeat, row.source_ids) for row in result.collect()] == [
        (expected, expected != text, [n] * (expected != text))
        for n, (text, expected) in enumerate(cases)
    ]


def test_removes_near_duplicates_and_handles_edge_cases(spark):
    passage = random_text("passage", 120, "aébc😀")
    long_text = random_text("long", 100_000)
    too_short = (
        f"{random_text(1, 60)} {' '.join(passage.split()[:49])} {random_text(2, 60)}"
    )
    too_different = replace_words(passage, *range(0, 120, 12))
    rows = [
        (1, f"{long_text} {passage}"),
        *[(2, f"ü {replace_words(passage, 40, 80)}\nend")] * 2,
    ]
    rows += [(3, too_short), (4, too_different)]
    rows += [
        (5, passage.replace("a", "A").replace(" ", "\t")),
        (6, None),
        (7, ""),
        (None, passage),
    ]
    docs = documents(spark, rows)
    result = dedup_passages(docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert collect_row_counts(
        result.selectExpr("doc_id", "text", "has_repeat", "string(source_ids)")
    ) == {
        (1, f"{long_text} {passage}", True, "[]"): 1,
        (2, "ü \nend", True, "[1]"): 2,
        (3, too_short, False, "[]"): 1,
        (4, too_different, False, "[]"): 1,
        (5, "", True, "[1]"): 1,
        (6, None, False, "[]"): 1,
        (7, "", False, "[]"): 1,
        (None, passage, False, "[]"): 1,
    }


def test_overlapping_windows_do_not_inflate_shuffle_size(spark, as_if_large, shuffles):
    """The synthetic texts combine a few common lines in many orders, so nearly every window is unresolved."""
    rng = random.Random(0)
    lines = [random_text(n, 30) for n in range(40)]
    texts = [" ".join(rng.sample(lines, 12)) for _ in range(60)]
    find_repeats(documents(spark, list(enumerate(texts))))
    assert max(shuffle["bytes"] for shuffle in shuffles) < 12 * sum(map(len, texts))


def test_duplicates_are_not_shuffled_as_one_row_per_word(spark, as_if_large, shuffles):
    """The synthetic texts all contain the same long passage."""
    passage = random_text("passage", 1000)
    texts = [
        f"{random_text((n, 'a'), 5)} {passage} {random_text((n, 'b'), 5)}"
        for n in range(100)
    ]
    duplicates = find_repeats(documents(spark, list(enumerate(texts)))).collect()
    assert sorted((row.doc_id, row.source_doc_id) for row in duplicates) == [
        (n, 0) for n in range(1, 100)
    ]
    assert all(passage in texts[row.doc_id][row.start : row.end] for row in duplicates)
    assert max(shuffle["rows"] for shuffle in shuffles) < 1000 * len(texts) / 3


def windows_to_tiles(
    windows: list[tuple[int, int, int, list[int], bytes]],
) -> pa.RecordBatch:
    """Build a tile batch with a query row and a candidate row for each window.

    A window is a tuple of (key, document ID, first word index, tokens, mask of unresolved words).
    """
    rows = [
        (
            key,
            0,
            0,
            doc_id,
            offset,
            mix64(np.array(tokens, np.uint64)).tobytes(),
            row_mask,
        )
        for key, doc_id, offset, tokens, unresolved_mask in windows
        for row_mask in (unresolved_mask, None)
    ]
    return pa.record_batch(
        list(map(list, zip(*rows))),
        ["key", "row", "column", "doc_id", "first", "tokens", "open"],
    )


@pytest.mark.parametrize("percent, max_gap", [(75, 2), (50, 4), (100, 0)])
def test_match_tiles_agrees_with_all_pairs_comparison(percent, max_gap):
    rng = random.Random(percent)
    similarity = PassageSimilarity(9, 2, percent, max_gap=max_gap)
    fragments = [
        [0],
        [0, 0, 0],
        [1] * 6,
        [2, 3] * 3,
        *(rng.choices(range(1, 60), k=4) for _ in range(8)),
    ]
    windows, expected = [], []
    for key, size in enumerate((1, 150, 3, 20)):
        for n in range(size):
            tokens = sum(rng.choices(fragments, k=6), [])[: 2 * similarity.reach + 1]
            unresolved_mask = bytes(rng.random() < 0.2 for _ in range(len(tokens) + 1))
            windows.append((key, n // 3, n % 3 * 7, tokens, unresolved_mask))
    for index, (key, doc_id, offset, doc_tokens, unresolved_mask) in enumerate(windows):
        unresolved = {
            word_index for word_index, flag in enumerate(unresolved_mask) if flag
        }
        for _, source_id, source_offset, source_tokens, _ in (
            window for window in windows[:index] if window[0] == key
        ):
            source_limit = (
                offset - source_offset - 1
                if source_id == doc_id
                else len(source_tokens)
            )
            unmasked = (
                [token or object() for token in tokens]
                for tokens in (doc_tokens, source_tokens)
            )
            for doc_range, source_range in passages_apart(
                *unmasked, source_limit, similarity.span, percent, max_gap
            ):
                if covered := unresolved.intersection(
                    range(doc_range.start, doc_range.stop + 1)
                ):
                    unresolved -= covered
                    source_bounds = (
                        source_offset + source_range.start,
                        source_offset + source_range.stop + 1,
                    )
                    expected.append(
                        (
                            doc_id,
                            offset + doc_range.start,
                            offset + doc_range.stop + 1,
                            source_id,
                            *source_bounds,
                        )
                    )
    assert expected and sorted(
        crowded_windows.match_tiles(windows_to_tiles(windows), similarity)
    ) == sorted(expected)


def test_windows_that_share_only_a_repeated_word_are_not_compared(monkeypatch):
    monkeypatch.setattr(
        crowded_windows, "passages_apart", compare_spy := Mock(wraps=passages_apart)
    )
    windows = [
        (0, n, 0, [2 * n] * 30 + [1] * 30 + [2 * n + 1] * 30, b"\1" * 94)
        for n in range(1, 300)
    ]
    tiles = windows_to_tiles([*windows, (0, 300, *windows[99][2:])])
    assert list(crowded_windows.match_tiles(tiles, PassageSimilarity())) == [
        (300, 0, 94, 100, 0, 94)
    ]
    assert compare_spy.call_count == 1


@pytest.mark.parametrize("percent, max_gap", [(75, 20), (60, 4), (100, 0)])
def test_near_duplicates_are_compared_only_if_they_cover_unresolved_words(
    monkeypatch, percent, max_gap
):
    """Each synthetic copy replaces spans of the original with longer or shorter ones and moves one span."""
    similarity = PassageSimilarity(percent=percent, max_gap=max_gap)
    rng = random.Random(percent)
    windows = []
    expected = []
    required_pairs = set()
    for n in range(1, 100):
        tokens = list(range(1, 111))
        for edit in range(4):
            position = rng.randrange(100)
            tokens[position : position + rng.randint(3, 7)] = [
                1000 * n + 10 * edit + k for k in range(rng.randint(3, 6))
            ]
        tokens = (tokens[n % 5 :] + tokens[: n % 5])[: 2 * similarity.reach + 1]
        windows.append((0, n, 0, tokens, b"\1" * (len(tokens) + 4)))
    for index, (_, doc_id, _, doc_tokens, unresolved_mask) in enumerate(windows):
        unresolved = set(range(len(unresolved_mask)))
        for _, source_id, _, source_tokens, _ in windows[:index]:
            for doc_range, source_range in similar_passages(
                doc_tokens, source_tokens, 46, percent, max_gap
            ):
                if covered := unresolved.intersection(
                    range(doc_range.start, doc_range.stop + 4)
                ):
                    unresolved -= covered
                    expected.append(
                        (
                            doc_id,
                            doc_range.start,
                            doc_range.stop + 4,
                            source_id,
                            source_range.start,
                            source_range.stop + 4,
                        )
                    )
                    required_pairs.add((doc_id, source_id))
    monkeypatch.setattr(
        crowded_windows, "passages_apart", compare_spy := Mock(wraps=passages_apart)
    )
    assert expected and sorted(
        crowded_windows.match_tiles(windows_to_tiles(windows), similarity)
    ) == sorted(expected)
    assert compare_spy.call_count == len(required_pairs)


def test_repeated_word_is_not_searched_again_from_every_position(monkeypatch):
    monkeypatch.setattr(
        compact_windows, "similar_passages", search_spy := Mock(wraps=similar_passages)
    )
    doc_tokens = ["la"] * 100
    source_tokens = ["ti"] * 60 + ["la"] * 60
    assert list(passages_apart(doc_tokens, source_tokens, 59, 46, 75, 20)) == [
        (range(47, 100), range(60, 106))
    ]
    assert search_spy.call_count == 2


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_rebatch_by_key_splits_only_at_key_boundaries(size):
    table = pa.table({"key": [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(size), "key")
    ]
    assert (
        sum(batches, []) == table["key"].to_pylist()
        and max(map(len, batches)) < size + 5
    )
    assert all(
        batch[-1] != next_batch[0] for batch, next_batch in zip(batches, batches[1:])
    )
