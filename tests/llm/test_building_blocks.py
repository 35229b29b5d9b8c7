"""Tests for word hashing, union-find, prefix sums and sampling."""

import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr, xxhash64

from innmart.llm.arrays import slice_by_text_size
from innmart.llm.prefix_sums import with_prefix_sum
from innmart.llm.sampling import balanced_sample
from innmart.llm.union_find import union
from innmart.llm.words import shingle_hashes, shingles_of, split_words
from innmart.sources.scratch import Workspace
from tests.llm.made_up import words_of

TEXTS = st.lists(st.text("aAb\0é😀aaaaaa \t\n ", max_size=60), max_size=6)


def same_partition(hashes, values) -> bool:
    return len(hashes) == len(values) and len(set(hashes)) == len(set(values)) == len(
        set(zip(hashes, values))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_only_for_equal_words_and_shingles(texts):
    words = split_words(pa.array(texts, pa.string()))
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    assert same_partition(
        words.hashes, [word for text in texts for word in words_of(text)]
    )
    shingles = [shingle for text in texts for shingle in shingles_of(text.encode(), 3)]
    assert same_partition(shingle_hashes(words, 3)[0], shingles)


def test_slicing_preserves_all_texts_without_splitting_them():
    texts = ["", "a" * 25, "b", "", "c" * 9, "d"]
    slices = list(slice_by_text_size([pa.record_batch({"text": texts})], 10))
    assert (
        len(slices) > 1
        and [text for batch in slices for text in batch["text"].to_pylist()] == texts
    )


def test_union_find_roots_path_and_star_graphs_at_min_node(spark, as_if_large):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((1_000, leaf) for leaf in range(500, 800)),
        (7_000, 7_000),
        (9, 9),
    ]
    with Workspace(spark) as workspace:
        forest_df = union(
            workspace.save(spark.createDataFrame(edges, "a long, b long")), workspace
        )
        assert dict(forest_df.select("node", "root").collect()) == {
            **dict.fromkeys(range(-19, 20), -20),
            **dict.fromkeys([*range(501, 800), 1_000], 500),
        }


def test_prefix_sums_accumulate_across_range_partitions(spark, as_if_large):
    result_df = with_prefix_sum(
        spark.range(500).withColumn("amount", col("id") % 7),
        [desc("id")],
        "amount",
        "before",
    )
    expected = list(accumulate((n % 7 for n in range(499, 0, -1)), initial=0))
    assert [row.before for row in result_df.orderBy(desc("id")).collect()] == expected


def test_balanced_sample_is_bounded_and_keeps_all_rows_of_rare_labels(spark):
    df = spark.range(3_000).withColumn(
        "label", expr("CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'hot' END")
    )
    labels = balanced_sample(df, "label", xxhash64("id"), 50)["label"].to_pylist()
    assert 30 <= len(labels) <= 50 and labels.count("rare") == 5 and None not in labels
