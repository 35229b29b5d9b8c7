import random

import numpy as np
import pytest

from innmart.llm import qgram_filter
from innmart.llm.decontamination import drop_contaminated, find_contamination
from innmart.llm.qgram_filter import PassageIndex, MatchTolerance
from tests.compare import collect_row_counts
from tests.llm.made_up import documents, random_text

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(passage: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (passage_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Deliberately corrupt the text with random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(("", "é", "a")) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("max_hits", [50, 1 << 20])
def test_qgram_filter_matches_full_alignment(monkeypatch, max_hits):
    monkeypatch.setattr(qgram_filter, "MAX_HITS", max_hits)
    rng = random.Random(0)
    tolerance = MatchTolerance(passage_chars=24, stride=7, edit_percent=15, q=4)

    def random_string(size: int) -> str:
        return "".join(rng.choices("abé", k=size))

    items = [random_string(size) for size in (3, 4, 9, 24, 25, 50)] + ["a" * 30]
    texts = [
        random_string(n % 9)
        + apply_random_edits(rng.choice(items[2:]), n % 6, rng)
        + random_string(n % 4 * 20)
        for n in range(80)
    ]
    index = PassageIndex(items, tolerance)
    concatenated = "".join(items)
    expected = [
        (n, passage_id, edits)
        for n, text in enumerate(texts)
        for passage_id, (start, length) in enumerate(zip(index.start, index.length))
        if (edits := min_edit_distance(concatenated[start : start + length], text))
        <= tolerance.edits(length)
    ]
    assert (
        len(expected) > 100
        and list(map(tuple, np.stack(index.search(texts), axis=1))) == expected
    )


def test_detects_partial_leak_at_any_item_offset():
    """The benchmark item is synthetic, and its substrings are deliberately corrupted."""
    rng = random.Random(0)
    item = random_text("item", 30).replace(" ", "_")[:100]
    leaks = [item[start : start + 64] for start in range(37)]
    leaks += [apply_random_edits(item[n : n + 66], 2 + n % 7, rng) for n in range(21)]
    leaks += [item[8:13] + "é" + item[13:72]] * 7
    texts = ["#" * (n % 7) + leak for n, leak in enumerate(leaks)]
    expected = [
        (n, start, edits)
        for n, text in enumerate(texts)
        for start in range(37)
        if (edits := min_edit_distance(item[start : start + 64], text)) <= 6
    ]
    index = PassageIndex([item], MatchTolerance())
    text_ids, passage_ids, edits = index.search(texts)
    assert set(text_ids) >= set(range(37))
    assert list(zip(text_ids, index.start[passage_ids], edits)) == expected


def test_detects_leaks_across_blocks_and_handles_edge_cases(spark):
    first_item = random_text("first", 40)
    second_item = random_text("second", 40, "äöüßжз")
    benchmark_df = documents(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (3, None),
            (4, ""),
            (5, "ab"),
        ],
        ITEM_SCHEMA,
    )
    contaminated_rows = [
        (1, f"{random_text('long', 200_000)} {first_item}"),
        (2, first_item.upper().replace(" ", "\n  ")),
        *[(3, apply_random_edits(first_item, 8, random.Random(0)))] * 2,
        (None, f"{second_item[50:140]} {first_item}"),
    ]
    clean_rows = [
        (3, random_text("clean", 300)),
        (4, first_item[:50]),
        (5, None),
        (6, ""),
        (7, "ab"),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    result_df = find_contamination(docs_df, benchmark_df, block_chars=300)
    assert collect_row_counts(
        result_df.selectExpr("doc_id", "contaminated", "string(leaks.item_id)")
    ) == {
        **{
            (1, True, "[1]"): 1,
            (2, True, "[1]"): 1,
            (3, True, "[1]"): 2,
            (None, True, "[null, 1]"): 1,
        },
        **{(doc_id, False, "[]"): 1 for doc_id, _ in clean_rows},
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and set(
        collect_row_counts(clean_df, "doc_id", "text")
    ) == set(clean_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
