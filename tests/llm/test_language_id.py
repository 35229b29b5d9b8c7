"""Tests for language identification. Two synthetic languages share letter frequencies and differ only in order."""

import random

import pytest

from innmart.llm.language_id import (
    identify_languages,
    filter_identified_languages,
    train_tagger,
)
from tests.compare import collect_row_counts
from tests.llm.made_up import documents

SYLLABLES = {"up": ("abc", "def"), "down": ("cba", "fed"), "far": ("日本", "жук")}
SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, generate_language_text(lang, 40, n), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    return train_tagger(
        documents(
            spark,
            [*rows, (1, "abc", None), (2, None, "none"), (3, "123", "digits")],
            SCHEMA,
        )
    )


def test_identifies_language_of_unseen_texts(spark, tagger):
    rows = [
        (n, generate_language_text(lang, 5, n), lang)
        for n in range(100, 120)
        for lang in SYLLABLES
    ]
    assert tagger.languages == ("down", "far", "up")
    predictions_df = identify_languages(documents(spark, rows, SCHEMA), tagger)
    assert predictions_df.where("lang <> lang_pred OR score < 0.8").isEmpty()


def test_labels_each_byte_of_mixed_language_text(tagger):
    labels = tagger.label_bytes(
        generate_language_text("up", 40)[:128]
        + generate_language_text("down", 40)[:100]
    )
    assert (
        len(labels) == 228
        and labels[:128].count("up") > 120
        and labels[128:].count("down") > 92
    )


def test_handles_edge_cases(spark, tagger):
    long_mixed_text = f"{generate_language_text('up', 30_000)} {generate_language_text('down', 70_000)}"
    rows = [
        (1, None, "up"),
        (2, "", None),
        (3, "12 + 3", "up"),
        (None, "abc def", None),
        *[(4, "жук", "up")] * 2,
    ]
    docs_df = documents(spark, [*rows, (5, long_mixed_text, "up")], SCHEMA)
    predictions_df = identify_languages(docs_df, tagger)
    assert collect_row_counts(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score, 1)")
    ) == {
        **{(doc_id, "und", 0.0): 1 for doc_id in (1, 2, 3)},
        **{(None, "up", 1.0): 1, (4, "far", 1.0): 2, (5, "down", 0.7): 1},
    }
    filtered_df = filter_identified_languages(docs_df, tagger, min_score=0.8)
    assert filtered_df.columns == docs_df.columns and collect_row_counts(
        filtered_df, "doc_id", "score"
    ) == {(None, "extra"): 1, (4, "extra"): 2}


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "abc", None)], SCHEMA)
    assert collect_row_counts(
        identify_languages(docs_df, train_tagger(docs_df)), "lang_pred", "score"
    ) == {("und", 0.0): 1}
