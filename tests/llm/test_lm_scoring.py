import math
import random
from collections import Counter

import pytest

from innmart.llm.lm_scoring import TrainingConfig, score_documents, train_language_model
from tests.llm.made_up import documents, random_text, words_of


def test_counts_and_base_scores_are_exact_for_in_memory_and_joined_words(spark):
    train_rows = [(n, random_text(n, 60, "abC")) for n in range(40)] + [
        (40, None),
        (41, "É é\0"),
    ]
    rows = [
        (None, "aa unseen"),
        *train_rows,
        (50, ""),
        (50, ""),
        (51, random_text("long", 30_000, "abc")),
    ]
    counts = Counter(word for _, text in train_rows for word in (*words_of(text), None))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def expected_row(doc_id, text):
        token_counts = [counts[word] for word in (*words_of(text), None)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )

    model = train_language_model(
        documents(spark, train_rows), TrainingConfig(held_words=100)
    )
    scored_rows = (
        score_documents(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (
        len(model.vocabulary.keys) <= 101 < len(counts) == model.vocabulary.n_distinct
    )
    assert model.vocabulary.masses.sum() == pytest.approx(
        smoothed_total, abs=0.5 * len(model.vocabulary.masses)
    )
    assert [row[:4] for row in scored_rows] == [expected_row(*row) for row in rows]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_word_order_affects_scores_of_unseen_documents(spark):
    rng = random.Random(0)
    phrases = [random_text(n, 4) for n in range(20)]
    texts = [" ".join(rng.choices(phrases, k=50)) for _ in range(401)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 200))
    model = train_language_model(documents(spark, list(enumerate(texts))[1:]))
    holdout_df = documents(spark, [(1, texts[0]), (2, shuffled_text)])
    original_row, shuffled_row = (
        score_documents(holdout_df, model).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < 2 * original_row.score
