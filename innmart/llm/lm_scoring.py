"""Score documents with a gated recurrent language model trained on the corpus itself.

Tokens are words with A-Z lower-cased, plus one end-of-document token, and are identified by 64-bit keys. The network
has one symbol for each of the most frequent words. All other words share one symbol per shape (a hash of the first two
bytes). Within a shape, probability is split by smoothed corpus counts, so every text has a nonzero probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from innmart.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    to_list_array,
    slice_by_text_size,
)
from innmart.llm.corpus import select_text_columns
from innmart.llm.recurrent import Adam
from innmart.llm.word_network import WordNetwork
from innmart.llm.words import split_words
from innmart.operators.lookup import lookup_join
from innmart.sources.scratch import Workspace, materialize

Batches = Iterator[pa.RecordBatch]
# The low bits of a key store the word's shape.
SHAPE_BITS = 8
NUM_SHAPES = 1 << SHAPE_BITS
END_KEY = 0
# Additive smoothing, so that unseen words have a nonzero probability.
SMOOTHING = 0.5
# Bytes of text a task processes per batch when counting, training or scoring.
GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. The symbol count, `classes` times `members`, must exceed the 256 shapes.

    The network is warmed up on a sample of about `warm_up_tokens`, capped at twice that. Each task then trains a
    replica on its whole partition and the replicas are averaged, giving one epoch over the data. The counts of at most
    `held_words` words are sent to every task; the rest stay in a table and are looked up with a join.
    """

    classes: int = 16
    members: int = 32
    units: int = 16
    window: int = 16
    lanes: int = 512
    rate: float = 0.005
    warm_up_tokens: int = 400_000
    warm_up_lanes: int = 64
    warm_up_rate: float = 0.02
    held_words: int = 500_000
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """In-memory vocabulary with the `keys`, `counts` and network `symbols` of the most frequent words.

    `masses` holds the total smoothed count of the words mapped to each symbol. `shape_symbols` maps shapes to symbols.
    """

    n_tokens: int
    n_distinct: int
    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    shape_symbols: np.ndarray
    masses: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its vocabulary index, which is -1 for out-of-vocabulary tokens."""
        indices = self._index.get_indexer(keys)
        return (
            np.where(
                indices < 0,
                self.shape_symbols[keys & (NUM_SHAPES - 1)],
                self.symbols[indices],
            ),
            indices,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` holds the `key` and `count` of every word in the training documents."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: WordNetwork


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in the documents and fit the network to them. Training is skipped for empty input.

    The counts are exact. The weights are reproducible as long as the input is partitioned the same way.
    """
    texts = select_text_columns(docs)
    partial_counts = texts.mapInArrow(_count_tokens, "key long, count long")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts, config)
    masses = vocabulary.masses.reshape(config.classes, config.members)
    network = WordNetwork.from_frequencies(
        masses, int(vocabulary.symbols[0]), config.units, config.seed
    )
    if vocabulary.n_tokens:
        _warm_up(network, texts, vocabulary, config)
        network = _train_and_average_partitions(network, texts, vocabulary, config)
    return LanguageModel(counts, vocabulary, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` per row.

    `score` is the model's log10 probability of the full, untruncated text, and `base_score` is the smoothed unigram
    baseline. Null text is scored like empty text, as a single end token. Rows are scored independently, so null ids
    and duplicate rows are allowed. Other columns are ignored, and empty input produces empty output.
    """
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_factors double, other_keys array<long>"
    scan = select_text_columns(docs).mapInArrow(
        partial(_score_batches, vocabulary=model.vocabulary, network=model.network),
        schema,
    )
    with Workspace(docs.sparkSession) as work:
        scanned = work.save(scan.withColumn("row_id", monotonically_increasing_id()))
        rare_counts = lookup_join(
            scanned.select("row_id", explode("other_keys").alias("key")),
            model.counts,
            ["key"],
            "inner",
        )
        rare_totals = rare_counts.groupBy("row_id").agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("log_found"),
        )
        log_counts = col("log_counts") + coalesce("log_found", lit(0.0))
        smoothed_total = model.vocabulary.n_tokens + SMOOTHING * (
            model.vocabulary.n_distinct + 1
        )
        return materialize(
            scanned.join(rare_totals, "row_id", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_known") + coalesce("n_found", lit(0))).alias("n_known"),
                (log_counts - col("n_tokens") * log10(lit(smoothed_total))).alias(
                    "base_score"
                ),
                (log_counts + col("log_factors")).alias("score"),
            )
        )


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and the token count of each text."""
    keys, lengths = [], []
    for chunk in slice_by_text_size([batch]):
        words = split_words(chunk["text"])
        shapes = (words.initials * GOLDEN_GAMMA) >> (64 - SHAPE_BITS)
        keys.append(
            np.insert(
                (words.hashes << SHAPE_BITS | shapes).view(np.int64),
                np.cumsum(words.counts),
                END_KEY,
            )
        )
        lengths.append(words.counts + 1)
    return np.concatenate(keys), np.concatenate(lengths)


def _count_tokens(batches: Batches) -> Batches:
    for batch in slice_by_text_size(batches, GROUP_BYTES):
        yield pa.record_batch(
            list(np.unique(_tokenize(batch)[0], return_counts=True)), ["key", "count"]
        )


def _build_vocabulary(counts: DataFrame, config: TrainingConfig) -> Vocabulary:
    """Build the vocabulary, taking its frequency cutoff from a histogram by shape and log count (8 bins per doubling)."""
    count_bin = floor(8 * log2("count"))
    grouped = counts.groupBy(
        pmod("key", lit(NUM_SHAPES)).alias("shape"), count_bin.alias("level")
    )
    histogram = (
        grouped.agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .toArrow()
        .to_pandas()
    )
    cumulative_words = (
        histogram.groupby("level")["words"].sum().sort_index(ascending=False).cumsum()
    )
    cutoff_bin = int(
        max(cumulative_words.index[cumulative_words > config.held_words], default=-1)
    )
    frequent = (
        counts.where((count_bin > cutoff_bin) | (col("key") == END_KEY))
        .toArrow()
        .to_pandas()
    )
    words = frequent[frequent["key"] != END_KEY].sort_values(
        ["count", "key"], ascending=False
    )
    keys = np.concatenate(([END_KEY], words["key"]))
    key_counts = np.concatenate(
        ([frequent["count"][frequent["key"] == END_KEY].sum()], words["count"])
    )

    n_word_symbols = min(config.classes * config.members - NUM_SHAPES, len(keys))
    masses = np.full(config.classes * config.members, SMOOTHING)
    masses[:NUM_SHAPES] += np.bincount(
        histogram["shape"],
        histogram["tokens"] + SMOOTHING * histogram["words"],
        NUM_SHAPES,
    )
    masses[:NUM_SHAPES] -= np.bincount(
        keys[:n_word_symbols] % NUM_SHAPES,
        key_counts[:n_word_symbols] + SMOOTHING * (key_counts[:n_word_symbols] > 0),
        NUM_SHAPES,
    )
    masses[NUM_SHAPES : NUM_SHAPES + n_word_symbols] += key_counts[:n_word_symbols]
    mass_order = np.argsort(-masses, kind="stable")
    symbol_ids = np.argsort(mass_order).astype(np.uint16)
    symbols = symbol_ids[
        np.concatenate(
            (NUM_SHAPES + np.arange(n_word_symbols), keys[n_word_symbols:] % NUM_SHAPES)
        )
    ]
    totals = int(histogram["tokens"].sum()), int(histogram["words"].sum())
    return Vocabulary(
        *totals, keys, key_counts, symbols, symbol_ids[:NUM_SHAPES], masses[mass_order]
    )


def _warm_up(
    network: WordNetwork,
    texts: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig,
) -> None:
    """Train on sampled token sequences first, so that the per-partition replicas do not diverge early."""
    sequence_length = 16 * config.window

    def split_into_sequences(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, GROUP_BYTES):
            symbols = vocabulary.look_up(_tokenize(batch)[0])[0]
            sequences = [
                symbols[start : start + sequence_length].tobytes()
                for start in range(0, len(symbols), sequence_length)
            ]
            yield pa.record_batch({"symbols": sequences})

    uniform_hash = xxhash64(lit(config.seed), "doc_id") / 2.0**64 + 0.5
    sampled = texts.where(
        uniform_hash <= config.warm_up_tokens / vocabulary.n_tokens
    ).mapInArrow(split_into_sequences, "symbols binary")
    capped_sample = (
        sampled.orderBy(xxhash64("symbols"))
        .limit(2 * config.warm_up_tokens // sequence_length)
        .toArrow()
    )
    symbols = np.frombuffer(b"".join(capped_sample["symbols"].to_pylist()), np.uint16)
    network.learn(
        symbols,
        Adam(network.weights()),
        config.warm_up_rate,
        config.warm_up_lanes,
        config.window,
    )


def _train_and_average_partitions(
    network: WordNetwork,
    texts: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig,
) -> WordNetwork:
    def train_replica(batches: Batches) -> Batches:
        replica = network.with_flat(network.flat())
        n_tokens = 0
        optimizer = Adam(replica.weights())
        for batch in slice_by_text_size(batches, GROUP_BYTES):
            symbols = vocabulary.look_up(_tokenize(batch)[0])[0]
            replica.learn(symbols, optimizer, config.rate, config.lanes, config.window)
            n_tokens += len(symbols)
        if n_tokens:
            weights = replica.flat()
            yield pa.record_batch(
                {
                    "n_tokens": [n_tokens],
                    "weights": to_list_array(np.array([len(weights)]), weights),
                }
            )

    replicas = texts.mapInArrow(train_replica, "n_tokens long, weights array<float>")
    weights = replicas.select(
        "n_tokens", posexplode("weights").alias("place", "weight")
    )
    weighted_mean = F.sum(col("weight").cast("double") * col("n_tokens")) / F.sum(
        "n_tokens"
    )
    averaged = (
        weights.groupBy("place")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return network.with_flat(averaged["weight"].to_numpy())


def _score_batches(
    batches: Batches, vocabulary: Vocabulary, network: WordNetwork
) -> Batches:
    """Compute partial scores per text, where P(token) = smoothed count * P(symbol) / symbol mass.

    Words outside the in-memory vocabulary are treated as unseen here, and are returned in `other_keys` so that a later
    join can add their counts.
    """
    log_masses = np.log10(vocabulary.masses)
    counts = np.append(vocabulary.counts, 0)
    log_counts = np.log10(counts + SMOOTHING)
    for batch in slice_by_text_size(batches, GROUP_BYTES):
        keys, lengths = _tokenize(batch)
        symbols, vocab_indices = vocabulary.look_up(keys)
        sum_per_text = partial(np.add.reduceat, indices=counts_to_offsets(lengths)[:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": sum_per_text((counts > 0)[vocab_indices]),
                "log_counts": sum_per_text(log_counts[vocab_indices]),
                "log_factors": network.log_likelihoods(symbols, lengths) / np.log(10)
                - sum_per_text(log_masses[symbols]),
                "other_keys": to_list_array(
                    sum_per_text(vocab_indices < 0), keys[vocab_indices < 0]
                ),
            }
        )
