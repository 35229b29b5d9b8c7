"""Queries that apply each operator to a full dataset table. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    greatest,
    lit,
    size,
    sort_array,
)

from innmart.llm.corpus import in_fold, read_table
from innmart.llm.decontamination import find_contamination
from innmart.llm.language_id import identify_languages, train_tagger
from innmart.llm.license_scan import find_licenses
from innmart.llm.line_dedup import dedup_lines
from innmart.llm.lm_scoring import score_documents, train_language_model
from innmart.llm.mixing import MixConfig, plan_mix
from innmart.llm.near_duplicates import find_near_duplicate_groups
from innmart.llm.neighbours import find_nearest_neighbours
from innmart.llm.passage_dedup import dedup_passages

TRAINING_MIX = MixConfig(weights=(5, 2, 1), max_epochs=3)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing near-duplicates of earlier lines."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 50 == 0), k=5
    ).orderBy("query_id", "rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the training mix takes from each document."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the benchmark items with a passage that occurs in it."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_tagger(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. `score` is the highest template containment, or 1 for a fixed-phrase match."""

    def join_labels(*columns: str) -> Column:
        return array_join(
            sort_array(array_distinct(concat(*(col(name).label for name in columns)))),
            ",",
        )

    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        join_labels("phrases").alias("base_labels"),
        join_labels("phrases", "notices").alias("labels"),
        greatest(
            array_max("notices.containment"), (size("phrases") > 0).cast("double")
        ).alias("score"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing passages of 50+ words that near-duplicate earlier corpus text."""
    return dedup_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
