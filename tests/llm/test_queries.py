"""Tests for every LLM query and the corpus pipeline, on the sample dataset and on empty tables."""

import hashlib
import inspect
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from innmart.expected_sql import expected_sql
from innmart.llm import queries
from tests.compare import assert_same_rows, collect_row_counts
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, documents, random_text, words_of

FUNCTIONS = inspect.getmembers(queries, inspect.isfunction)
QUERIES = {
    name: func for name, func in FUNCTIONS if func.__module__ == queries.__name__
}
QUERIES["pipeline"] = corpus_pipeline.run
TABLES = ("documents", "embeddings", "benchmark")


@pytest.fixture(scope="module")
def tables(test_data):
    return {
        name: pq.read_table(test_data / "sf0.01" / f"{name}.parquet") for name in TABLES
    }


@pytest.fixture(scope="module")
def result_of(spark, test_data, tables, tmp_path_factory):
    """Yield a function that returns a query's result by name and dataset.

    Queries run concurrently because a single query leaves most cores idle on tables this small.
    """
    data_dirs = {
        "sample": test_data / "sf0.01",
        "empty": tmp_path_factory.mktemp("empty"),
    }
    for name, table in tables.items():
        pq.write_table(table.slice(0, 0), data_dirs["empty"] / f"{name}.parquet")

    def run_query(name, dataset):
        return QUERIES[name](spark, str(data_dirs[dataset])).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {
        (name, dataset): pool.submit(run_query, name, dataset)
        for dataset in data_dirs
        for name in reversed(QUERIES)
    }
    yield lambda name, dataset="sample": futures[name, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def beside_documents(result_of, tables):
    def join_with_documents(name):
        joined_pdf = (
            result_of(name)
            .to_pandas()
            .merge(
                tables["documents"].to_pandas(), on="doc_id", suffixes=("_after", "")
            )
        )
        assert len(joined_pdf) == len(result_of(name)) == len(tables["documents"])
        return joined_pdf

    return join_with_documents


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result_with_same_column_types(result_of, name):
    empty = result_of(name, "empty")
    sample = result_of(name)
    assert len(empty) == 0 < len(sample) and empty.schema.types == sample.schema.types


def test_near_duplicate_components(result_of, tables):
    with duckdb.connect() as connection:
        connection.register("documents", tables["documents"])
        expected = pa.table(
            connection.sql(expected_sql(queries.near_duplicate_components))
        )
    assert_same_rows(result_of("near_duplicate_components"), expected)


def test_language_model_beats_unigram_baseline_on_held_out_documents(beside_documents):
    pdf = beside_documents("language_model_scores")
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in pdf.doc_id
    ]
    assert set(pdf.train_tokens) == {
        sum(len(words_of(text)) + 1 for text in pdf.text[~pdf.held_out])
    }
    assert pdf.score[pdf.held_out].sum() > 0.97 * pdf.base_score[pdf.held_out].sum()


def test_language_prediction_accuracy_on_held_out_documents(beside_documents):
    pdf = beside_documents("predicted_languages").query("held_out")
    assert (pdf.lang_pred == pdf.lang).mean() >= 0.98 and pdf.score.between(0, 1).all()


def test_embedding_neighbours_recall(result_of, tables):
    vectors = np.array(tables["embeddings"].sort_by("vec_id")["embedding"].to_pylist())
    exact_neighbours = np.argsort(
        -vectors @ (vectors.T / np.linalg.norm(vectors, axis=1)), axis=1
    )[:, 1:6]
    actual = result_of("embedding_neighbours").to_pylist()
    assert (
        np.mean([row["vec_id"] in exact_neighbours[row["query_id"]] for row in actual])
        >= 0.9
    )


def test_license_labels(beside_documents):
    labels_by_phrase = {
        "MIT License": "mit",
        "Apache License": "apache-2.0",
        "CC BY-NC": "cc-by,cc-by-nc",
    }
    labels_by_phrase |= {
        "General Public License": "gpl,gpl-3.0",
        "rights reserved": "reserved",
    }
    for row in beside_documents("license_labels").itertuples():
        words = words_of(row.text, r"[0-9a-z\x80-\U0010ffff]+")
        labels = [
            label
            for phrase, label in labels_by_phrase.items()
            if phrase.lower().replace("-", " ") in " ".join(words)
        ]
        assert (row.n_words, row.labels, row.score) == (
            len(words),
            ",".join(sorted(labels)),
            bool(labels),
        )


def test_only_documents_containing_benchmark_items_are_contaminated(
    beside_documents, tables
):
    items = tables["benchmark"]["text"].to_pylist()
    pdf = beside_documents("benchmark_leaks")
    assert pdf.contaminated.any() and list(pdf.contaminated) == [
        any(map(text.count, items)) for text in pdf.text
    ]


def test_pipeline_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    body = random_text("body", 200)
    footer = random_text("footer", 10)
    item = random_text("item", 30)
    long_text = random_text("long", 60_000)
    rewrapped = "\n".join(
        " ".join(body.split()[start : start + 20]) for start in range(0, 200, 20)
    )
    texts = [
        None,
        "",
        "12 + 3",
        f"{body}\n{footer}",
        f"{random_text(4, 30)}\n{footer}",
        footer,
        rewrapped,
        f"{long_text} {item}",
    ]
    rows = [(n, text, "xx", None, None) for n, text in enumerate(texts)]
    rows += [
        (None, "no id", None, None, 5),
        *[(8, random_text(8, 30), "xx", None, 0)] * 2,
    ]
    docs = documents(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "epoch", "n_words"]
    assert collect_row_counts(
        result.where("n_chars = length(text)"),
        "doc_id",
        "text",
        CONFLICTING_COLUMN_NAMES[0],
    ) == {
        (3, texts[3], "extra"): 1,
        (4, random_text(4, 30), "extra"): 1,
        (None, "no id", "extra"): 1,
        (8, random_text(8, 30), "extra"): 2,
    }
