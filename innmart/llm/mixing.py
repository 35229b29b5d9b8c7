"""Mix sources to target weights: order each by hash, prefix-sum its word counts and truncate at its exact budget."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from innmart.llm.corpus import select_text_columns, sanitized_text
from innmart.llm.prefix_sums import with_prefix_sum
from innmart.operators.lookup import lookup_join
from innmart.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The positive `weights` are assigned round-robin to sources in code point order, nulls last.

    The mix contains `share` times the corpus word count, and no source is read more than `max_epochs` times.
    """

    weights: tuple[float, ...] = (1,)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and `taken` per row.

    If a source hits its epoch limit, the shortfall is redistributed to the others by weight. Each source contributes
    its target, rounded to a whole word: full epochs first, then documents ordered by a hash of their ids, with the
    last one truncated. `taken` counts the words used from a document across epochs and is independent of partitioning.

    Null or empty text has no words, and long text is counted in full. A null source is treated as its own source, and
    null ids are included in the ordering. Duplicate rows are separate documents and sort next to each other. Other
    columns are ignored, and empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as work:
        return _allocate_word_budgets(
            work.save(
                select_text_columns(docs, "source").select(
                    "doc_id", "source", _word_count()
                )
            ),
            config,
        )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per document and `epoch` in which it contributes words.

    Input columns are preserved, with `text` truncated where a budget ends, and `epoch` (1-based) and `n_words` added
    or replaced. Documents without words are dropped.
    """
    plan = _allocate_word_budgets(
        docs.select("doc_id", "source", _word_count(), struct("*").alias("row")), config
    ).where("taken > 0")
    epochs = plan.withColumn(
        "epoch", explode(sequence(lit(1), ceil(col("taken") / col("size"))))
    )
    n_words = least("size", col("taken") - (col("epoch") - 1) * col("size"))
    row = col("row")
    text = when(n_words == col("size"), row.text).otherwise(
        _first_words(row.text, n_words.cast("int"))
    )
    output_row = (
        row.withField("text", text)
        .withField("epoch", col("epoch").cast("int"))
        .withField("n_words", n_words)
    )
    return epochs.select(output_row.alias("row")).select("row.*")


def _word_count() -> Column:
    return regexp_count(sanitized_text(), lit(r"\S+")).cast("long").alias("size")


def _first_words(text: Column, count: Column) -> Column:
    return array_join(F.slice(split(text, r"(?<=\S)(?=\s)"), 1, count), "")


def _allocate_word_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's budget to its documents. Range partitioning by source and hash splits skewed sources."""
    sort_keys = [
        "source",
        xxhash64(lit(config.seed), col("doc_id").cast("long")),
        "doc_id",
        "size",
    ]
    doc_offsets = with_prefix_sum(doc_sizes, sort_keys, "size", "before")
    sources = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("origin")
    )
    with Workspace(doc_sizes.sparkSession) as work:
        targets = materialize(_with_targets(work.save(sources), config, work))
    joined = lookup_join(doc_offsets, targets, ["source"], null_safe=["source"])
    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    remaining_budget = budget % source_size - (col("before") - col("origin"))
    full_epochs = call_function("div", budget, source_size)
    allocated_words = full_epochs * col("size") + least(
        "size", greatest(remaining_budget, lit(0))
    )
    return joined.select(
        *doc_sizes.columns, "source_size", "target", allocated_words.alias("taken")
    )


def _with_targets(sources: DataFrame, config: MixConfig, work: Workspace) -> DataFrame:
    """Add each source's `target` by water-filling: raise words per unit weight until uncapped sources cover the rest."""
    sort_keys = [asc_nulls_last("source")]
    ranked = with_prefix_sum(
        sources.withColumn("one", lit(1)), sort_keys, "one", "rank", work.save
    )
    weight = lit([float(w) for w in config.weights])[
        (col("rank") % len(config.weights)).cast("int")
    ]
    max_words = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = ranked.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return ranked.select(
                *sources.columns,
                least(max_words.cast("double"), weight * words_per_weight).alias(
                    "target"
                )
            )
        words_per_weight = next_words_per_weight
