"""Five-stage pipeline from raw documents to a training mix. Each stage is materialized before the next starts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from innmart.llm.corpus import read_table
from innmart.llm.decontamination import drop_contaminated
from innmart.llm.language_id import filter_identified_languages, train_tagger
from innmart.llm.line_dedup import dedup_lines
from innmart.llm.mixing import mix_sources
from innmart.llm.near_duplicates import drop_near_duplicates
from innmart.llm.queries import TRAINING_MIX
from innmart.sources.scratch import Workspace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language tagger on the labelled documents and keep the documents it identifies confidently.

    Documents whose text is null, empty or has no letters are dropped. Unlabelled documents can be kept, but the
    result is empty if no document has a label. Duplicate rows are either all kept or all dropped.
    """
    return filter_identified_languages(docs, train_tagger(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents with no remaining lines.

    `n_chars` is recomputed from the new text. Null, empty and blank texts have no lines, so they are dropped.
    """
    deduplicated = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    remaining = deduplicated.where("n_lines > n_lines_removed")
    return _with_char_count(
        remaining.select(col("row").withField("text", col("text")).alias("row")).select(
            "row.*"
        )
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, returning one row per document and `epoch`.

    `n_chars` is recomputed for truncated texts. Null counts as a separate source. Texts without words are dropped.
    """
    return _with_char_count(mix_sources(docs, TRAINING_MIX))


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from a dataset's `documents` table.

    Every stage reads full texts, accepts nulls in any column, passes other columns through and returns empty
    output for empty input. A stage's files are deleted as soon as the next stage is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            previous_docs, docs = docs, workspace.save(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
