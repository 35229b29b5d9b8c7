"""Detect license notices by exact phrase matching and an exact containment join of text blocks with templates.

The join uses the prefix, length and positional filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection" (2008), with words ordered by ascending corpus frequency.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from innmart.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    ranges,
    run_starts,
    slice_by_text_size,
)
from innmart.llm.corpus import select_text_columns
from innmart.llm.words import PUNCTUATION_TABLE, split_words
from innmart.sources.scratch import Workspace, materialize

Batches = Iterator[pa.RecordBatch]
LabelledTexts = Sequence[tuple[str, str]]

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs with the standard wording of each license's notice.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

SCAN_SCHEMA = """doc_id long, n_words long, phrases array<struct<word: long, label: string>>,
    blocks array<struct<width: long, word: long, lead: long, ranks: array<long>>>"""


class _Template(NamedTuple):
    """A license template: sorted ranks of its distinct words, the minimum overlap for a match, and its block width."""

    label: str
    tokens: list[int]
    needed: int
    width: int

    @property
    def prefix(self) -> list[int]:
        """The rarest words, used by the prefix filter. A matching block must contain at least one of them."""
        return self.tokens[: len(self.tokens) - self.needed + 1]


def find_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    percent: int = 90,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `phrases` (`word`, `label`) and `notices` (also `width`, `containment`) per row.

    Words are runs of ASCII letters and digits and of other scripts, with A-Z lower-cased, indexed from 0. For each
    template, a block starts at every occurrence of one of its words. The block width is twice the smallest power of
    two that fits the template, so a notice that fits in a block is found at any offset. Every block containing at
    least `percent` of a template's distinct words is reported as a notice at its first `word`. Both lists are sorted.

    Null or empty text has no words and no matches. Rows are scanned independently, so null ids and duplicate rows are
    allowed. Word frequency ties are broken by hash, which does not affect results. Templates and phrases without words
    are skipped. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_text_columns(docs)
    template_words = _hash_labelled_texts(templates)
    phrase_words = _hash_labelled_texts(phrases)
    vocabulary = _sort_words_by_frequency(
        texts, {word for _, words in template_words + phrase_words for word in words}
    )
    ranked_templates = [
        _build_template(label, vocabulary.get_indexer(words), percent)
        for label, words in template_words
    ]
    ranked_phrases = [
        (label, vocabulary.get_indexer(words)) for label, words in phrase_words
    ]
    scan = texts.mapInArrow(
        partial(
            _scan_batches,
            vocabulary=vocabulary,
            templates=ranked_templates,
            phrases=ranked_phrases,
        ),
        SCAN_SCHEMA,
    )
    with Workspace(docs.sparkSession) as work:
        scanned = work.save(scan.withColumn("row_id", monotonically_increasing_id()))
        notice = struct("word", "label", "width", "containment")
        matches = _containment_join(
            scanned.select("row_id", inline("blocks")), ranked_templates
        )
        notices = matches.groupBy("row_id").agg(
            sort_array(collect_list(notice)).alias("notices")
        )
        joined = scanned.join(notices, "row_id", "left").withColumn(
            "notices", coalesce("notices", array())
        )
        return materialize(joined.select("doc_id", "n_words", "phrases", "notices"))


def _hash_labelled_texts(labelled_texts: LabelledTexts) -> list[tuple[str, np.ndarray]]:
    hashed = [
        (label, split_words(pa.array([text]), PUNCTUATION_TABLE).hashes)
        for label, text in labelled_texts
    ]
    return [(label, words) for label, words in hashed if len(words)]


def _build_template(label: str, ranks: np.ndarray, percent: int) -> _Template:
    tokens = np.unique(ranks).tolist()
    return _Template(
        label,
        tokens,
        max(-(-len(tokens) * percent // 100), 1),
        2 << (len(ranks) - 1).bit_length(),
    )


def _sort_words_by_frequency(texts: DataFrame, word_hashes: set) -> pd.Index:
    """Sort the given word hashes by ascending corpus frequency. Other words cannot contribute to an overlap."""
    vocabulary = pd.Index(np.array(sorted(word_hashes), np.uint64))

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in slice_by_text_size(batches):
            indices = vocabulary.get_indexer(
                split_words(batch["text"], PUNCTUATION_TABLE).hashes
            )
            counts += np.bincount(indices[indices >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = dict(
        texts.mapInArrow(count_words, "place long, count long")
        .groupBy("place")
        .sum("count")
        .collect()
    )
    return vocabulary.take(
        sorted(range(len(vocabulary)), key=lambda index: totals.get(index, 0))
    )


def _scan_batches(
    batches: Batches,
    vocabulary: pd.Index,
    templates: list[_Template],
    phrases: list[tuple],
) -> Batches:
    for batch in slice_by_text_size(batches):
        words = split_words(batch["text"], PUNCTUATION_TABLE)
        ranks = vocabulary.get_indexer(words.hashes)
        offsets = counts_to_offsets(words.counts)
        positions = np.flatnonzero(ranks >= 0)
        text_ids = counts_to_run_ids(words.counts)[positions]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "phrases": _find_phrase_positions(ranks, offsets, phrases),
                "blocks": _build_candidate_blocks(
                    text_ids,
                    positions - offsets[text_ids],
                    ranks[positions],
                    len(batch),
                    templates,
                ),
            }
        )


def _find_phrase_positions(
    ranks: np.ndarray, text_offsets: np.ndarray, phrases: list[tuple]
) -> pa.Array:
    matches = [[] for _ in text_offsets[1:]]
    for label, phrase_ranks in phrases:
        starts = np.flatnonzero(ranks == phrase_ranks[0])
        for offset, rank in enumerate(phrase_ranks):
            starts = starts[ranks.take(starts + offset, mode="clip") == rank]
        for start, text_id in zip(
            starts, np.searchsorted(text_offsets, starts, "right") - 1
        ):
            if start + len(phrase_ranks) <= text_offsets[text_id + 1]:
                matches[text_id].append((start - text_offsets[text_id], label))
    return pa.array(
        map(sorted, matches),
        pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()})),
    )


def _build_candidate_blocks(
    text_ids: np.ndarray,
    positions: np.ndarray,
    ranks: np.ndarray,
    n_texts: int,
    templates: list[_Template],
) -> pa.Array:
    """Return, per text, the rank sets of blocks that pass the prefix and length filters for a template of their width.

    Each block starts at a word of such a template, its `lead`. Advancing a window to its first template word does not
    reduce its overlap.
    """
    blocks = [[] for _ in range(n_texts)]
    packed_positions = text_ids << 32 | positions
    for width in sorted({template.width for template in templates}):
        width_templates = [
            template for template in templates if template.width == width
        ]
        starts = np.unique(
            np.concatenate(
                [
                    _find_block_starts(packed_positions, ranks, template)
                    for template in width_templates
                ]
            )
        )
        start_indices, end_indices = np.searchsorted(
            packed_positions, (starts, starts + width)
        )
        packed_ranks = np.unique(
            counts_to_run_ids(end_indices - start_indices) << 32
            | ranks[ranges(start_indices, end_indices - start_indices)]
        )
        block_offsets = np.append(run_starts(packed_ranks >> 32), len(packed_ranks))
        for block_id in np.flatnonzero(
            np.diff(block_offsets)
            >= min(template.needed for template in width_templates)
        ):
            text_id, start = divmod(starts[block_id], 1 << 32)
            block_ranks = packed_ranks[
                block_offsets[block_id] : block_offsets[block_id + 1]
            ] % (1 << 32)
            blocks[text_id].append(
                (width, start, ranks[start_indices[block_id]], block_ranks)
            )
    block_type = pa.struct(
        {
            "width": pa.int64(),
            "word": pa.int64(),
            "lead": pa.int64(),
            "ranks": pa.list_(pa.int64()),
        }
    )
    return pa.array(blocks, pa.list_(block_type))


def _find_block_starts(
    packed_positions: np.ndarray, ranks: np.ndarray, template: _Template
) -> np.ndarray:
    """Return template word positions that start a block with a prefix word and enough matches, counting duplicates."""
    starts, prefix_positions = (
        packed_positions[np.isin(ranks, tokens)]
        for tokens in (template.tokens, template.prefix)
    )

    def count_per_block(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions, starts + template.width) - np.searchsorted(
            positions, starts
        )

    return starts[
        (count_per_block(prefix_positions) > 0)
        & (count_per_block(starts) >= template.needed)
    ]


def _containment_join(blocks: DataFrame, templates: list[_Template]) -> DataFrame:
    """Join blocks to templates on their rarest shared prefix word. Templates are a fixed list and are broadcast."""
    postings = blocks.sparkSession.createDataFrame(
        [
            (*template, position, rank)
            for template in templates
            for position, rank in enumerate(template.prefix)
        ],
        "label string, tokens array<long>, needed int, width long, template_place int, rank long",
    )
    probes = blocks.select("*", posexplode("ranks").alias("block_place", "rank"))
    overlap = size(array_intersect("ranks", "tokens"))
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("block_place") >= col("needed")
    is_duplicate_pair = arrays_overlap(
        F.slice("ranks", 1, "block_place"), F.slice("tokens", 1, "template_place")
    )
    return (
        probes.join(broadcast(postings), ["width", "rank"])
        .where(array_contains("tokens", col("lead")))
        .where(
            length_filter
            & positional_filter
            & ~is_duplicate_pair
            & (overlap >= col("needed"))
        )
        .withColumn("containment", overlap / size("tokens"))
    )
