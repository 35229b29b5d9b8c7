from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from innmart.llm import buckets, near_duplicates
from innmart.llm.corpus import text_hash
from innmart.llm.hyperminhash import (
    band_keys,
    estimate_jaccard,
    expected_collisions,
    sketch_sets,
)
from innmart.llm.near_duplicates import (
    DocumentSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from innmart.llm.words import shingle_hashes, shingles_of
from innmart.sources.scratch import materialize
from tests.compare import collect_row_counts
from tests.llm.made_up import (
    documents,
    brute_force_components,
    jaccard,
    random_text,
    replace_words,
    word_shingles,
)


def sketch_pairs(n_pairs: int, n_shared: int, n_unique: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    sides = (hashes[:, : n_shared + n_unique], hashes[:, n_unique:])
    (left, size), (right, _) = (
        sketch_sets(side.flatten(), np.full(n_pairs, n_shared + n_unique))
        for side in sides
    )
    return [left, right, size, size]


@pytest.mark.parametrize(("shared", "own"), [(6, 1), (120, 20), (6_000, 1_000)])
def test_pairs_at_threshold_have_unbiased_estimates_and_share_a_band(shared, own):
    sketches = sketch_pairs(300, shared, own)
    assert estimate_jaccard(*sketches)[0].mean() == pytest.approx(0.75, abs=0.01)
    assert (band_keys(sketches[0], 5) == band_keys(sketches[1], 5)).any(axis=1).all()


def test_expected_collisions_match_observed_collisions():
    left, right, *sizes = sketch_pairs(4_000, 0, 500)
    assert ((left == right) & (left != 0)).sum() == pytest.approx(
        expected_collisions(*sizes).sum(), rel=0.25
    )


def make_tile(texts: list[str]) -> pa.RecordBatch:
    """Build a tile in which each text is a singleton component and all but the first have `is_stray` set."""
    (sketch_batch,) = near_duplicates._sketch_batches(
        [pa.record_batch({"text": texts})], DocumentSimilarity()
    )
    members = [
        {"node": n, "root": n, "is_stray": n > 0, "text": texts[n], **row}
        for n, row in enumerate(sketch_batch.to_pylist())
    ]
    return pa.record_batch({"strays": [members[1:]], "members": [members]})


def find_tile_edges(tile: pa.RecordBatch) -> list[list[int]]:
    edge_batches = near_duplicates._compare_tiles([tile], DocumentSimilarity())
    return sorted(
        sorted(edge.values()) for batch in edge_batches for edge in batch.to_pylist()
    )


def test_tile_compares_exact_shingles_only_for_pairs_passing_hash_filter(monkeypatch):
    near_misses = [
        f"{random_text('passage', 104)} {random_text(n, 18)}" for n in range(20)
    ]
    monkeypatch.setattr(
        near_duplicates, "shingles_of", shingles_spy := Mock(wraps=shingles_of)
    )
    assert find_tile_edges(
        make_tile([*near_misses, replace_words(near_misses[3], 121)])
    ) == [[3, 20]]
    assert shingles_spy.call_count == 2


def test_tile_edges_are_unaffected_by_repeated_shingles_or_hash_collisions(monkeypatch):
    def colliding_shingle_hashes(*args):
        hashes, counts = shingle_hashes(*args)
        return hashes % 7, counts

    words = random_text("exact", 44).split()
    texts = [
        " ".join(tokens)
        for tokens in (
            words,
            words[:34],
            words[11:],
            words[:30] * 3,
            words[:2],
            words[:2] + [""],
        )
    ]
    shingle_sets = list(map(word_shingles, texts))
    tile = make_tile(texts)
    expected = [
        [i, j]
        for i, j in combinations(range(len(shingle_sets)), 2)
        if jaccard(shingle_sets[i], shingle_sets[j]) >= 0.75
    ]
    assert [0, 1] in expected and find_tile_edges(tile) == expected
    monkeypatch.setattr(near_duplicates, "shingle_hashes", colliding_shingle_hashes)
    assert find_tile_edges(tile) == expected


def test_shuffles_only_candidate_texts_even_with_null_or_duplicate_ids(
    spark, as_if_large, shuffles
):
    edge_cases = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        (-1, "same id"),
        (-2, ""),
    ]
    docs_df = spark.createDataFrame(
        [*edge_cases, *((n, random_text(n, 5)) for n in range(1_000))],
        "doc_id long, text string",
    )
    hashed_df = docs_df.select("*", text_hash())
    candidates_df = spark.createDataFrame(
        [(0, *edge_cases[0]), (1, *edge_cases[1])],
        "node long, doc_id long, text string",
    )
    result_df = materialize(
        near_duplicates._fetch_candidate_texts(
            hashed_df, candidates_df.select("node", "doc_id", text_hash())
        )
    )
    assert collect_row_counts(result_df) == {(0, "no id"): 1, (1, "twice"): 1}
    assert sum(shuffle["rows"] for shuffle in shuffles) < 100


def test_connected_components_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(buckets, "TILE_SIDE", 16)
    base_text = random_text("base", 70)
    boundary_words = random_text("exact", 44).split()
    texts = [
        *(replace_words(base_text, n % 70, n * 11 % 67, seed=n % 2) for n in range(80)),
        *[random_text("copied", 30)] * 60,
        *(f"{random_text('passage', 40)} {random_text(n, 15)}" for n in range(30)),
        *(" ".join(boundary_words[:size]) for size in (44, 34)),
        *(" ".join(reversed(boundary_words[:size])) for size in (44, 33)),
        *(
            "Two Words",
            "two\twords\n",
            "two words more",
            "a b c d e a b c d e",
            "b c d e a b c d e a",
            "É",
            "é",
        ),
        *(None, "", "", " \n"),
    ]
    shingle_sets = list(map(word_shingles, texts))
    roots = brute_force_components(
        len(shingle_sets),
        lambda i, j: jaccard(shingle_sets[i], shingle_sets[j]) >= 0.75,
    )
    assert 3 < len(set(roots[:80])) < 75
    assert set(
        collect_row_counts(
            find_near_duplicate_groups(documents(spark, list(enumerate(texts))))
        )
    ) == {(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)}


def test_handles_edge_cases(spark):
    long_text = random_text("long", 100_000)
    short_text = random_text("short", 20)
    rows = [
        (1, long_text),
        (2, replace_words(long_text, 99_999)),
        (3, short_text),
        (3, short_text),
        (4, short_text),
        (4, "other"),
        (5, None),
    ]
    docs_df = documents(spark, [*rows, (None, short_text), (None, "alone")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        (1, long_text): 1,
        (3, short_text): 2,
        (4, "other"): 1,
        (5, None): 1,
        (None, "alone"): 1,
    }
    assert collect_row_counts(deduped_df, "doc_id", "text") == expected
