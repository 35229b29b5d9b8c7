from innmart.llm import buckets
from innmart.llm.line_dedup import LineSimilarity, dedup_lines
from innmart.sources.scratch import Workspace
from tests.compare import get_executed_plan, collect_row_counts
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    brute_force_components,
    jaccard,
    random_text,
    replace_words,
)

FOOTER = random_text("footer", 12)
CHAIN = random_text("chain", 100)


def brute_force_line_dedup(rows: list[tuple[int, str]]) -> dict[int, str]:
    line_records = [
        (doc_id, n, line)
        for doc_id, text in sorted(rows)
        for n, line in enumerate(text.split("\n"))
    ]
    stripped_lines = [line.strip(" \t\r\f\v") for *_, line in line_records]
    shingle_sets = [
        {line[start : start + 8] for start in range(max(len(line) - 7, bool(line)))}
        for line in stripped_lines
    ]
    roots = brute_force_components(
        len(shingle_sets), lambda i, j: jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8
    )
    deduped = [
        record for index, record in enumerate(line_records) if roots[index] == index
    ]
    return {
        doc_id: "\n".join(
            line for line_doc_id, _, line in deduped if line_doc_id == doc_id
        )
        for doc_id, _ in rows
    }


def test_keeps_first_line_per_component_without_python_udfs(spark, monkeypatch):
    rows = [
        *((n, f"{random_text(n, 20)}\n\n{FOOTER}") for n in range(10, 40)),
        *((50 - n, replace_words(CHAIN, *range(0, 20 * n, 10))) for n in range(6)),
        (1, f"  {FOOTER}\r\nok\n \t\nok\nOK"),
        (2, "-" * 20 + "\n" + "-" * 500),
        (
            3,
            f"{random_text('wide', 40, '漢字かな😀é')}\n{replace_words(random_text('wide', 40, '漢字かな😀é'), 39)}\n",
        ),
    ]
    plans, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda workspace, df: plans.append(get_executed_plan(df))
        or original_save(workspace, df),
    )
    result_df = dedup_lines(documents(spark, rows))
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force_line_dedup(
        rows
    )
    assert not any(
        keyword in plan
        for plan in (*plans, get_executed_plan(result_df))
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_matches_brute_force_near_threshold_in_oversized_buckets(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(buckets, "TILE_SIDE", 16)
    base_text = random_text("base", 24)
    rows = [
        (n, replace_words(base_text, n % 24, n * 7 % 23, seed=n % 3)) for n in range(70)
    ]
    expected = brute_force_line_dedup(rows)
    assert 5 < sum(map(bool, expected.values())) < 65
    result_df = dedup_lines(
        documents(spark, rows), LineSimilarity(bands=24, band_rows=1)
    )
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_default_bands_have_high_recall_just_above_threshold(spark):
    lines = [random_text(n, 60)[:120] + "." for n in range(300)]
    rows = [(n, f"{line}\n{line[:-11]}{'#' * 11}") for n, line in enumerate(lines)]
    assert (
        dedup_lines(documents(spark, rows)).where("n_lines_removed = 1").count() >= 292
    )


def test_equal_shingle_sets_have_equal_signatures_regardless_of_length_and_padding(
    spark,
):
    patterns = ["-", "ab", "xyz", "é漢"]
    periodic_lines = [
        (pattern * 20)[:length] for length in range(12, 20) for pattern in patterns
    ]
    padded_lines = [
        line
        for pad in " \t\r\f\v"
        for line in (f"{pad}short", f"short{pad}", f" {pad}short {pad}")
    ]
    rows = [(1, "\n".join(periodic_lines)), (2, "\n".join(["short", *padded_lines]))]
    result_df = dedup_lines(
        documents(spark, rows), LineSimilarity(bands=1, band_rows=64)
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "\n".join(periodic_lines[: len(patterns)]),
        2: "short",
    }


def test_handles_edge_cases(spark):
    many_lines = "\n".join(random_text(n, 5) for n in range(20_000))
    long_line = random_text("long", 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, FOOTER),
        (4, FOOTER),
        (5, "mine"),
        (5, f"{FOOTER}\nalso mine"),
    ]
    rows += [(None, "no id"), (6, many_lines), *[(7, f"{long_line}\n{long_line}!")] * 2]
    result_df = dedup_lines(documents(spark, rows))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_lines_removed",
    ]
    assert collect_row_counts(
        result_df, "doc_id", "text", "n_lines", "n_lines_removed", "node"
    ) == {
        (1, None, 0, 0, "extra"): 1,
        (2, "", 0, 0, "extra"): 1,
        (3, "\n \n", 0, 0, "extra"): 1,
        (4, FOOTER, 1, 0, "extra"): 2,
        (5, "mine", 1, 0, "extra"): 1,
        (5, "also mine", 2, 1, "extra"): 1,
        (None, "no id", 1, 0, "extra"): 1,
        (6, many_lines, 20_000, 0, "extra"): 1,
        (7, long_line, 2, 1, "extra"): 2,
    }
