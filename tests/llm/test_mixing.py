from collections import Counter

import pytest

from innmart.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.compare import collect_row_counts
from tests.llm.made_up import documents, random_text, words_of

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(5, 2, 1))
# Sources are listed in code point order, so their weights are 5, 2, 1, 5, 2.
WORD_COUNTS_BY_SOURCE = {"Z": 20, "a": 300, "b": 3_000, "é": 0, None: 680}
ROWS = [
    (1_000 * n + k, random_text((n, k), 20), name)
    for n, name in enumerate(WORD_COUNTS_BY_SOURCE)
    for k in range(WORD_COUNTS_BY_SOURCE[name] // 20)
]


def test_sources_meet_exact_targets_regardless_of_partitioning(spark, as_if_large):
    docs_df = documents(spark, [*ROWS, (-1, None, "é")], SCHEMA)
    plan_df = plan_mix(docs_df, RECIPE)
    # Z is capped at 60 words, then a at 900; b and null split the remaining 3,040 in a 1:2 ratio.
    assert dict(
        plan_df.select("source", "target").distinct().collect()
    ) == pytest.approx({"Z": 60, "a": 900, "b": 3_040 / 3, "é": 0, None: 6_080 / 3})
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == {
        "Z": 60,
        "a": 900,
        "b": 1_013,
        "é": 0,
        None: 2_027,
    }
    assert collect_row_counts(plan_df.where("source = 'b'"), "taken") == {
        (20,): 50,
        (13,): 1,
        (0,): 99,
    }
    assert collect_row_counts(plan_df.where("source IS NULL"), "taken") == {
        (60,): 33,
        (47,): 1,
    }
    assert collect_row_counts(
        plan_mix(docs_df.repartition(3), RECIPE)
    ) == collect_row_counts(plan_df)


def test_mix_matches_planned_word_counts(spark):
    edge_cases = [
        (None, "no\tid\n", "a"),
        (7, "", None),
        *[(8, "twice over", "Z")] * 2,
        (9, random_text("long", 50_000), "b"),
    ]
    docs_df = documents(spark, ROWS + edge_cases, SCHEMA)
    texts_by_id = {doc_id: text for doc_id, text, _ in ROWS + edge_cases}
    mix_df = mix_sources(docs_df, RECIPE)
    word_counts = Counter()
    assert mix_df.columns == [*docs_df.columns, "epoch", "n_words"]
    for row in mix_df.collect():
        assert (
            texts_by_id[row.doc_id].startswith(row.text)
            and len(words_of(row.text)) == row.n_words
            and row.epoch <= 3
        )
        word_counts[row.doc_id] += row.n_words
    assert word_counts == Counter(
        dict(plan_mix(docs_df, RECIPE).groupBy("doc_id").sum("taken").collect())
    )
    assert word_counts[8] == 12 and word_counts.total() == 54_006
