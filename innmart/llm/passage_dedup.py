"""Remove exact and near-duplicate passages, across and within documents, using compact windows.

Each window is matched to the first window in the corpus with the same key, so even a passage shared by a third of all
documents costs only one match per copy. Matches from several hash functions that contain a common subsequence in both
documents become candidates, which are then verified by comparing their words.

The first occurrence of a hot key may have nothing else in common with the others. A second pass therefore groups
subsequences by their words if all their windows are shared and most have hot keys (more than two occurrences, or
repeated within one text). This ensures that no exact duplicate is missed. Finally, windows next to still-unmatched
words are compared with all earlier occurrences of their key, including those in the same text, in bounded-size tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from innmart.llm.arrays import (
    counts_to_offsets,
    slice_by_text_size,
    utf8_bytes,
    rebatch_by_key,
)
from innmart.llm.compact_windows import TokenSequences, passages_apart
from innmart.llm.corpus import (
    DOCUMENT_KEY,
    text_hash,
    select_text_columns,
    sanitized_text,
    with_result_columns,
)
from innmart.llm.crowded_windows import (
    SHARED_WINDOWS_SCHEMA,
    SHARED_WINDOW_DTYPE,
    SPANS_SCHEMA,
    WINDOW_CONTEXT_SCHEMA,
    TILE_KEY,
    find_hot_key_positions,
    is_within_removed_ranges,
    repeated_stretches,
    match_tiles,
    shared_windows,
    extract_window_contexts,
    flatten_windows,
    with_tokens,
)
from innmart.llm.occurrences import (
    MATCH_FIELDS,
    OCCURRENCE_FIELDS,
    Batches,
    bucket_by_key,
    estimate_num_buckets,
    map_documents,
    build_records,
    find_repeated_occurrences,
)
from innmart.llm.sweeps import SIDE_PREFIXES, agreeing_runs, equal_runs
from innmart.llm.words import shingle_hashes, shingles_of, split_words
from innmart.operators.lookup import lookup_join, split_by_bloom_filter
from innmart.operators.sizes import hint_shuffle_join
from innmart.sources.scratch import Workspace, materialize

WINDOW_FIELDS = [
    *MATCH_FIELDS,
    *((side + name, "<i4") for side in SIDE_PREFIXES for name in ("left", "right")),
]
EXCERPT_SCHEMA = (
    "doc_id long, first long, after long, text_hash long, offset long, excerpt binary"
)
REPEAT_COLUMNS = (
    "doc_id",
    "text_hash",
    "start",
    "end",
    "source_doc_id",
    "source_text_hash",
    "source_start",
    "source_end",
)
VERIFIED_COLUMNS = (*REPEAT_COLUMNS, "first", "after")
CANDIDATE_SCHEMA = "doc_id long, first long, after long, source_doc_id long, source_first long, source_after long"
# Average number of unmatched windows (strays) and distinct windows with the same key (members) per tile.
TILE_STRAYS, TILE_MEMBERS = 2048, 1024
# Tiles are co-partitioned if their keys' first unmatched windows fall in the same block of this many shingles of a text.
SITE_SHINGLES = 256


@dataclass(frozen=True)
class PassageSimilarity:
    """Passages of at least `min_words` are duplicates if the Jaccard similarity of their shingles reaches `percent`.

    At least `min_hashes` of the `hashes` must match. With the defaults, this holds for 99.5% of pairs at the threshold
    and for all exact duplicates. A passage never extends across more than `max_gap` unmatched shingles.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 75
    hashes: int = 6
    min_hashes: int = 2
    max_gap: int = 20

    @property
    def span(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """Maximum number of distinct shingles in a passage that can match a minimum-length passage."""
        return self.span * 100 // self.percent


def find_repeats(
    docs: DataFrame, similarity: PassageSimilarity = PassageSimilarity()
) -> DataFrame:
    """Return one row per verified repeat: `doc_id`, `text_hash`, `start`, `end` and their `source_` counterparts.

    Offsets are in code points, with `end` exclusive. The source either has a smaller id or ends before the repeat
    starts in the same text. Words are split on ASCII whitespace and compared with A-Z lower-cased. Texts are not
    truncated. Rows with a null id or fewer than `min_words` words are skipped, and rows are deduplicated by id,
    keeping the minimum text. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    with Workspace(docs.sparkSession) as work:
        texts = _dedup_by_doc_id(docs, work)
        n_buckets = estimate_num_buckets(texts)
        windows = _find_repeated_windows(texts, similarity, n_buckets, work)
        window_candidates = work.save(_find_window_candidates(windows, similarity))
        doc_windows = work.save(
            map_documents(windows, WINDOW_FIELDS, shared_windows, SHARED_WINDOWS_SCHEMA)
        )
        work.release(windows)
        repeats = _verify_candidates(texts, window_candidates, similarity, work)
        hot_key_docs = work.save(
            _find_hot_key_documents(texts, doc_windows, repeats, similarity)
        )
        exact_candidates = work.save(
            _find_exact_match_candidates(hot_key_docs, similarity, n_buckets)
        )
        hot_key_shingles = work.save(
            _find_hot_key_shingles(hot_key_docs, similarity, n_buckets)
        )
        work.release(hot_key_docs)
        repeated_spans = work.save(_find_repeated_spans(hot_key_shingles, similarity))
        work.release(hot_key_shingles)
        repeats = repeats.unionByName(
            _verify_candidates(texts, exact_candidates, similarity, work)
        )
        hot_key_candidates = work.save(
            _find_hot_key_candidates(
                repeated_spans, doc_windows, repeats, similarity, work
            )
        )
        work.release(repeated_spans, doc_windows)
        return materialize(
            repeats.unionByName(
                _verify_candidates(texts, hot_key_candidates, similarity, work)
            ).select(*REPEAT_COLUMNS)
        )


def dedup_passages(
    docs: DataFrame, similarity: PassageSimilarity = PassageSimilarity()
) -> DataFrame:
    """Remove the passages reported by `find_repeats` from `text`, keeping the first occurrence of each.

    All rows and columns are returned, with these columns added or replaced: `has_repeat` (the text contains a repeated
    passage, even as its first occurrence), `n_chars_removed`, the `removed` spans (`start`, `end`) and their sorted
    `source_ids`. Skipped rows, such as those with null or empty text, are unchanged. Duplicate rows get the same result.
    """
    repeats = find_repeats(docs, similarity)
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "start", "end", "source_doc_id", "source_start", "source_end"
    )
    starts_run = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_run = _with_run_ids(repeats, window_spec, starts_run).groupBy(
        *DOCUMENT_KEY, "run"
    )
    merged_spans = by_run.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span"),
        collect_set("source_doc_id").alias("source_ids"),
    )
    sources = repeats.select(
        *(col(f"source_{name}").alias(name) for name in DOCUMENT_KEY)
    ).distinct()
    by_document = merged_spans.unionByName(sources, allowMissingColumns=True).groupBy(
        *DOCUMENT_KEY
    )
    removals = by_document.agg(
        sort_array(collect_list("span")).alias("removed"),
        sort_array(array_distinct(flatten(collect_list("source_ids")))).alias(
            "source_ids"
        ),
    )
    return with_result_columns(docs, materialize(removals), _remove_spans)


def _remove_spans(found: Column) -> dict[str, Column]:
    removed = coalesce(found.removed, array())
    zero = lit(0).cast("long")
    starts = array_prepend(removed.end, zero)
    ends = array_append(removed.start, octet_length(sanitized_text()))
    retained_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(sanitized_text(), start + 1, end - start),
    )
    return {
        "text": when(size(removed) > 0, array_join(retained_segments, "")).otherwise(
            col("text")
        ),
        "has_repeat": found.isNotNull(),
        "n_chars_removed": aggregate(
            removed, zero, lambda total, span: total + span.end - span.start
        ),
        "removed": removed,
        "source_ids": coalesce(found.source_ids, array()),
    }


def _with_run_ids(
    rows: DataFrame, window_spec: WindowSpec, starts_run: Column
) -> DataFrame:
    return rows.withColumn("starts_run", starts_run).withColumn(
        "run", count_if("starts_run").over(window_spec)
    )


def _dedup_by_doc_id(docs: DataFrame, work: Workspace) -> DataFrame:
    texts = select_text_columns(docs, text_hash()).where("doc_id IS NOT NULL")
    duplicate_ids = work.save(
        texts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicates_by_id = lookup_join(
        texts, duplicate_ids, ["doc_id"], "left_semi"
    ).groupBy("doc_id")
    deduplicated = work.save(
        duplicates_by_id.agg(F.min(struct("text", "text_hash")).alias("least")).select(
            "doc_id", "least.*"
        )
    )
    return lookup_join(texts, duplicate_ids, ["doc_id"], "left_anti").unionByName(
        deduplicated
    )


def _build_token_sequences(
    batch: pa.RecordBatch, similarity: PassageSimilarity
) -> TokenSequences:
    return TokenSequences(
        *shingle_hashes(split_words(batch["text"]), similarity.shingle_words),
        similarity.span,
    )


def _find_repeated_windows(
    texts: DataFrame, similarity: PassageSimilarity, n_buckets: int, work: Workspace
) -> DataFrame:
    """Return the windows whose key occurs more than once, with `at` set to the window's centre."""

    def extract_windows(batch: pa.RecordBatch) -> np.ndarray:
        windows_by_hash = list(
            map(
                _build_token_sequences(batch, similarity).windows,
                range(similarity.hashes),
            )
        )
        columns = {
            name: np.concatenate([windows[name] for windows in windows_by_hash])
            for name in windows_by_hash[0]
        }
        doc_id = np.asarray(batch["doc_id"])[columns.pop("text")]
        return build_records(
            WINDOW_FIELDS, doc_id=doc_id, at=columns.pop("centre"), **columns
        )

    bucketed_df = work.save(
        bucket_by_key(texts.drop("text_hash"), extract_windows, n_buckets)
    )
    repeats = work.save(find_repeated_occurrences(bucketed_df, WINDOW_FIELDS))
    work.release(bucketed_df)
    return repeats


def _find_window_candidates(
    windows: DataFrame, similarity: PassageSimilarity
) -> DataFrame:
    """Find candidates with an interval join, implemented as a sweep over the matches of each document-source pair.

    Windows share a subsequence if each contains the centres of all the others, which is only possible for windows from
    different hash functions. Matches that are close together in both documents form one candidate if enough of them
    share a subsequence. Keys unique to the two documents are also swept separately, because a more frequent key may
    point to a different position in the source.
    """
    return map_documents(
        windows,
        WINDOW_FIELDS,
        partial(agreeing_runs, similarity=similarity),
        CANDIDATE_SCHEMA,
    )


def _with_removed_ranges(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Add a `cut` column with the word ranges of each document's repeats, or null if it has none."""
    removed_ranges = found.groupBy("doc_id").agg(
        collect_set(struct("first", "after")).alias("cut")
    )
    return documents.join(hint_shuffle_join(removed_ranges), "doc_id", "left")


def _find_hot_key_documents(
    texts: DataFrame,
    doc_windows: DataFrame,
    found: DataFrame,
    similarity: PassageSimilarity,
) -> DataFrame:
    """Return texts with a hot key, with their shared `windows`, count of `crowded` hash functions and `cut` ranges."""
    has_enough_windows = (
        length("windows") >= similarity.min_hashes * SHARED_WINDOW_DTYPE.itemsize
    )
    hot_key_docs = doc_windows.where((col("crowded") > 0) & has_enough_windows)
    return _with_removed_ranges(
        texts.drop("text_hash").join(hint_shuffle_join(hot_key_docs), "doc_id"), found
    )


def _find_exact_match_candidates(
    hot_key_docs: DataFrame, similarity: PassageSimilarity, n_buckets: int
) -> DataFrame:
    """Find candidates among minimum-length subsequences that have hot keys and are not covered by a verified repeat."""
    min_hot_hashes = similarity.hashes - similarity.min_hashes + 1

    def extract_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
        sequences, (*_, keys, is_hot_key) = _build_token_sequences(
            batch, similarity
        ), flatten_windows(batch["windows"])
        keys, first_indices = np.unique(keys, return_index=True)
        key_index = pd.Index(keys)
        is_hot_key = is_hot_key[first_indices]
        signatures = (
            sequences.keys(hash_index, sequences.minima(hash_index)[1])
            for hash_index in range(similarity.hashes)
        )
        key_positions = np.stack(list(map(key_index.get_indexer, signatures)))
        is_candidate = (key_positions >= 0).all(axis=0) & (
            is_hot_key[key_positions].sum(axis=0) >= min_hot_hashes
        )
        starts = sequences.starts[is_candidate]
        text_indices = sequences.text[is_candidate]
        keys_at_starts = sequences.fingerprints(starts, similarity.shingle_words)
        positions = starts - sequences.bounds[text_indices]
        is_covered = is_within_removed_ranges(
            batch["cut"], text_indices, positions, similarity.min_words
        )
        return build_records(
            MATCH_FIELDS,
            key=keys_at_starts,
            doc_id=np.asarray(batch["doc_id"])[text_indices],
            at=positions,
            covered=is_covered,
        )

    bucketed_df = bucket_by_key(
        hot_key_docs.where(col("crowded") >= min_hot_hashes),
        extract_fingerprints,
        n_buckets,
    )
    return map_documents(
        find_repeated_occurrences(bucketed_df, MATCH_FIELDS),
        MATCH_FIELDS,
        partial(equal_runs, similarity=similarity),
        CANDIDATE_SCHEMA,
    )


def _find_hot_key_shingles(
    hot_key_docs: DataFrame, similarity: PassageSimilarity, n_buckets: int
) -> DataFrame:
    """Return the shingles that occur more than once in the regions around hot-key windows."""

    def extract_shingles(batch: pa.RecordBatch) -> np.ndarray:
        tokens, counts = shingle_hashes(
            split_words(batch["text"]), similarity.shingle_words
        )
        text_indices, positions = find_hot_key_positions(
            batch["windows"], counts, similarity
        )
        keys = tokens[counts_to_offsets(counts)[text_indices] + positions].view(
            np.int64
        )
        return build_records(
            OCCURRENCE_FIELDS,
            key=keys,
            doc_id=np.asarray(batch["doc_id"])[text_indices],
            at=positions,
        )

    return find_repeated_occurrences(
        bucket_by_key(
            hot_key_docs.select("doc_id", "text", "windows"),
            extract_shingles,
            n_buckets,
        ),
        OCCURRENCE_FIELDS,
    )


def _find_repeated_spans(
    hot_key_shingles: DataFrame, similarity: PassageSimilarity
) -> DataFrame:
    """Return each document's spans that contain enough repeated shingles to form a passage."""
    return map_documents(
        hot_key_shingles,
        OCCURRENCE_FIELDS,
        partial(repeated_stretches, similarity=similarity),
        SPANS_SCHEMA,
    )


def _find_hot_key_candidates(
    stretches: DataFrame,
    doc_windows: DataFrame,
    found: DataFrame,
    similarity: PassageSimilarity,
    work: Workspace,
) -> DataFrame:
    """Find candidates for words not covered by a repeat in `found`, using all earlier occurrences of their hot keys."""

    def extract_contexts(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, column="tokens"):
            yield from extract_window_contexts(batch, similarity)

    def compare_tiles(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_key(
            slice_by_text_size(batches, column="tokens"), *TILE_KEY
        ):
            yield from match_tiles(batch, similarity)

    hot_key_docs = doc_windows.where("crowded > 0").drop("crowded")
    documents = _with_removed_ranges(
        stretches.join(hint_shuffle_join(hot_key_docs), "doc_id"), found
    )
    windows = work.save(documents.mapInArrow(extract_contexts, WINDOW_CONTEXT_SCHEMA))
    unmatched_windows = windows.where("open IS NOT NULL").drop("digest")
    partition_key = xxhash64(
        F.min(struct("doc_id", expr(f"centre DIV {SITE_SHINGLES}")))
    ).alias("site")
    grid_rows = work.save(
        unmatched_windows.groupBy("key").agg(
            ceil(count("*") / TILE_STRAYS).alias("rows"), partition_key
        )
    )
    by_content = lookup_join(
        windows.where("open IS NULL"), grid_rows, ["key"], "left_semi"
    ).groupBy("key", "length", "digest")
    distinct_windows = by_content.agg(
        F.min(struct("doc_id", "centre", "first", "offset")).alias("least")
    )
    members = work.save(distinct_windows.select("key", "length", "least.*"))
    columns = _column_names(CANDIDATE_SCHEMA)
    tiles = _assign_tiles(unmatched_windows, members, grid_rows, stretches, work)
    work.release(windows, members)
    pairs = tiles.mapInArrow(
        lambda batches: _rows_to_batches(compare_tiles(batches), CANDIDATE_SCHEMA),
        CANDIDATE_SCHEMA,
    )
    return (
        pairs.groupBy(*columns[:3])
        .agg(F.min(struct(*columns[3:])).alias("least"))
        .select(*columns[:3], "least.*")
    )


def _assign_tiles(
    strays: DataFrame,
    members: DataFrame,
    rows: DataFrame,
    stretches: DataFrame,
    work: Workspace,
) -> DataFrame:
    """Replicate each unmatched window across one row of its key's tile grid, and each member across one column.

    Tokens are attached only for this final shuffle. Windows with the same `site` overlap, so they compress well together.
    """

    def attach_tokens(batches: Batches) -> Batches:
        return map(with_tokens, slice_by_text_size(batches, column="tokens"))

    def explode_tile_indices(count_col: str, is_partitioned: Column) -> Column:
        hashed_index = array(pmod(xxhash64("doc_id", "centre"), count_col))
        all_indices = sequence(lit(0), col(count_col) - 1)
        return explode(when(is_partitioned, hashed_index).otherwise(all_indices))

    grid_columns = members.groupBy("key").agg(
        ceil(count("*") / TILE_MEMBERS).alias("columns")
    )
    grids = work.save(grid_columns.join(rows, "key"))
    all_windows = lookup_join(
        strays.unionByName(members, allowMissingColumns=True), grids, ["key"], "inner"
    )
    window = struct(
        "offset", "length", "key", "centre", "first", "open", "site", "rows", "columns"
    )
    window_structs = work.save(all_windows.select("doc_id", window.alias("window")))
    windows_by_doc = window_structs.groupBy("doc_id").agg(
        sort_array(collect_list("window")).alias("windows")
    )
    schema = (
        f"doc_id long, window {dict(window_structs.dtypes)['window']}, tokens binary"
    )
    windows = (
        stretches.select("doc_id", "tokens")
        .join(windows_by_doc, "doc_id")
        .mapInArrow(attach_tokens, schema)
    )
    is_member = col("open").isNull()
    return (
        windows.select("doc_id", "window.*", "tokens")
        .withColumn("row", explode_tile_indices("rows", ~is_member))
        .withColumn("column", explode_tile_indices("columns", is_member))
        .repartition("site", "row", "column")
        .sortWithinPartitions(*TILE_KEY, "doc_id", "centre", is_member)
        .select(*TILE_KEY, "doc_id", "first", "tokens", "open")
    )


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def _rows_to_batches(rows: Iterable[tuple], schema: str) -> Batches:
    rows = iter(rows)
    while chunk := list(islice(rows, 4096)):
        yield pa.record_batch(list(map(list, zip(*chunk))), _column_names(schema))


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: PassageSimilarity,
    work: Workspace,
) -> DataFrame:
    """Return the verified repeats within the candidates, each with its half-open word range [`first`, `after`)."""
    pairs = candidates
    excerpts = work.save(_extract_excerpts(texts, candidates, work))
    for side in SIDE_PREFIXES:
        prefixed_excerpts = excerpts.toDF(*(side + name for name in excerpts.columns))
        pairs = lookup_join(
            pairs,
            prefixed_excerpts,
            prefixed_excerpts.columns[:3],
            "inner",
            sample_from=candidates,
        )
    schema = ", ".join(f"{name} long" for name in VERIFIED_COLUMNS)
    repeats = work.save(
        pairs.mapInArrow(
            partial(_verify_batches, similarity=similarity), schema
        ).distinct()
    )
    work.release(excerpts)
    return repeats


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, work: Workspace
) -> DataFrame:
    """Extract the text and offset of each distinct word range, to avoid copying whole documents to every pair."""

    def slice_excerpts(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            words, rows = split_words(batch["text"]), []
            offsets_by_text = np.split(
                words.offsets, counts_to_offsets(words.counts)[1:-1]
            )
            for row, text_bytes, offsets in zip(
                batch.drop_columns("text").to_pylist(),
                utf8_bytes(batch["text"]),
                offsets_by_text,
            ):
                byte_offset = char_offset = 0
                for first_word, end_word in map(dict.values, row["ranges"]):
                    start = offsets[first_word]
                    end = (
                        offsets[end_word]
                        if end_word < len(offsets)
                        else len(text_bytes)
                    )
                    byte_offset, char_offset = start, char_offset + len(
                        text_bytes[byte_offset:start].decode()
                    )
                    rows.append(
                        (
                            row["doc_id"],
                            first_word,
                            end_word,
                            row["text_hash"],
                            char_offset,
                            text_bytes[start:end],
                        )
                    )
            yield pa.record_batch(
                list(map(list, zip(*rows))),
                [column.split()[0] for column in EXCERPT_SCHEMA.split(",")],
            )

    range_structs = [
        struct(*(col(side + name).alias(name) for name in ("doc_id", "first", "after")))
        for side in SIDE_PREFIXES
    ]
    ranges = candidates.select(inline(array(*range_structs))).distinct()
    sorted_ranges = sort_array(collect_list(struct("first", "after")))
    ranges_by_doc = work.save(
        ranges.groupBy("doc_id").agg(sorted_ranges.alias("ranges"))
    )
    prefiltered_texts, _ = split_by_bloom_filter(texts, ranges_by_doc, "doc_id")
    return prefiltered_texts.join(
        hint_shuffle_join(ranges_by_doc), "doc_id"
    ).mapInArrow(slice_excerpts, EXCERPT_SCHEMA)


def _verify_batches(batches: Batches, similarity: PassageSimilarity) -> Batches:
    def locate_passage(row: dict, side: str, shingle_range: range) -> tuple[int, ...]:
        excerpt = row[f"{side}excerpt"]
        suffix = excerpt.split(None, shingle_range.start)[-1]
        n_words = len(shingle_range) + similarity.shingle_words - 1
        n_trailing_bytes = sum(map(len, suffix.split(None, n_words)[n_words:]))
        start = row[f"{side}offset"] + len(excerpt[: -len(suffix)].decode())
        passage = suffix[: len(suffix) - n_trailing_bytes].rstrip()
        return (
            row[f"{side}doc_id"],
            row[f"{side}text_hash"],
            start,
            start + len(passage.decode()),
        )

    def find_matching_ranges(row: dict) -> Iterable[tuple[range, range]]:
        is_same_doc = row["doc_id"] == row["source_doc_id"]
        if row["excerpt"] == row["source_excerpt"] and not is_same_doc:
            full_range = range(
                len(row["excerpt"].split()) - similarity.shingle_words + 1
            )
            return (
                [(full_range, full_range)] if len(full_range) >= similarity.span else []
            )
        shingles = [
            shingles_of(row[f"{side}excerpt"], similarity.shingle_words)
            for side in SIDE_PREFIXES
        ]
        source_limit = (
            row["first"] - row["source_first"] - similarity.shingle_words + 1
            if is_same_doc
            else len(shingles[1])
        )
        return passages_apart(
            *shingles,
            source_limit,
            similarity.span,
            similarity.percent,
            similarity.max_gap,
        )

    for batch in slice_by_text_size(batches, column="excerpt"):
        repeats = []
        for row in batch.to_pylist():
            for repeat_range, source_range in find_matching_ranges(row):
                word_range = (
                    row["first"] + repeat_range.start,
                    row["first"] + repeat_range.stop + similarity.shingle_words - 1,
                )
                repeats.append(
                    (
                        *locate_passage(row, SIDE_PREFIXES[0], repeat_range),
                        *locate_passage(row, SIDE_PREFIXES[1], source_range),
                        *word_range,
                    )
                )
        if repeats:
            yield pa.record_batch(
                list(map(list, zip(*repeats))), list(VERIFIED_COLUMNS)
            )
