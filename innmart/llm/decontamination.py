"""Detect documents that contain benchmark passages, verbatim or lightly edited."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from innmart.llm.arrays import run_starts, slice_by_text_size
from innmart.llm.corpus import (
    DOCUMENT_KEY,
    text_hash,
    select_text_columns,
    sanitized_text,
    with_result_columns,
    drop_matched_documents,
)
from innmart.llm.prefix_sums import with_prefix_sum
from innmart.llm.qgram_filter import PassageIndex, MatchTolerance
from innmart.operators.frames import union_all
from innmart.sources.scratch import Workspace, materialize

# Benchmark block size in characters, which a block may exceed by at most one item. Each block costs one corpus scan.
BLOCK_CHARS = 2_000_000
LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, share double, edits long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and `leaks` per row, given a benchmark with `item_id` and `text`.

    An item leaks into a document if one of its passages occurs anywhere in the text within the edit distance budget,
    ignoring case and whitespace. Each leak records the `item_id`, the fraction of the item's passages found (`share`)
    and their minimum edit distance (`edits`). Documents are scanned without a shuffle; only the leaks are shuffled.

    Null or empty texts are uncontaminated. Items that are null or shorter than a q-gram match nothing. Ids may be null
    on either side, duplicate documents get the same result and duplicate items count once. Other columns are ignored.
    Empty input returns no rows, and an empty benchmark marks every document as uncontaminated.
    """

    def build_result_columns(result: Column) -> dict[str, Column]:
        leaks = coalesce(result.leaks, array())
        return {
            "contaminated": size(leaks) > 0,
            "n_items": size(leaks).cast("long"),
            "leaks": leaks,
        }

    leaks_df = _find_leaks(docs, benchmark, tolerance, block_chars)
    join_keys = {name: col(name) for name in DOCUMENT_KEY}
    return with_result_columns(
        docs.select("doc_id", text_hash()), leaks_df, build_result_columns, join_keys
    ).drop("text_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    return drop_matched_documents(
        docs, _find_leaks(docs, benchmark, tolerance, block_chars)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    texts_df = select_text_columns(docs, text_hash())
    with Workspace(docs.sparkSession) as work:
        leak_dfs = [
            work.save(
                texts_df.mapInArrow(
                    partial(_search_batches, items=items, tolerance=tolerance),
                    LEAKS_SCHEMA,
                )
            )
            for items in _iter_benchmark_blocks(benchmark, block_chars, work)
        ]
        leaks = sort_array(collect_set(struct("item_id", "share", "edits")))
        return materialize(
            union_all(leak_dfs).groupBy(*DOCUMENT_KEY).agg(leaks.alias("leaks"))
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int, work: Workspace
) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitized_text()
    ).withColumn("chars", length("text") + 1)
    offsets_df = with_prefix_sum(
        items_df, ["item_id", xxhash64("text")], "chars", "before", work.save
    )
    for start in range(
        0, (offsets_df.agg(F.max("before")).first()[0] or 0) + 1, block_chars
    ):
        block = offsets_df.where(
            col("before").between(start, start + block_chars - 1)
        ).toArrow()
        if len(block) or not start:
            yield block


def _search_batches(
    batches: Iterator[pa.RecordBatch], items: pa.Table, tolerance: MatchTolerance
) -> Iterator[pa.RecordBatch]:
    index = PassageIndex(items["text"].to_pylist(), tolerance)
    item_ids = items["item_id"].combine_chunks()
    for batch in slice_by_text_size(batches):
        doc_idx, passage_idx, edits = index.search(batch["text"].to_pylist())
        if len(doc_idx):
            group_starts = run_starts(doc_idx, index.item[passage_idx])
            item_idx = index.item[passage_idx[group_starts]]
            matched_fraction = (
                np.diff(group_starts, append=len(doc_idx)) / index.n_passages[item_idx]
            )
            doc_keys = batch.select(DOCUMENT_KEY).take(doc_idx[group_starts])
            columns = [
                *doc_keys.columns,
                item_ids.take(item_idx),
                matched_fraction,
                np.minimum.reduceat(edits, group_starts),
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "item_id", "share", "edits"])
