"""Language identification with a byte-level bidirectional GRU."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from innmart.llm.arrays import counts_to_run_ids, slice_by_text_size, utf8_bytes
from innmart.llm.corpus import sanitized_text
from innmart.llm.recurrent import Adam, Gru, softmax
from innmart.llm.sampling import balanced_sample
from innmart.operators.sizes import repartition_small_scan

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# Texts are split into consecutive segments of this many bytes for both training and inference.
SEGMENT_BYTES = 64
# Pads the last segment of a text. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF
# Inference batch size: large enough to amortise numpy's per-call overhead, small enough to fit in the CPU cache.
BATCH_SEGMENTS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Uses one excerpt each from at most `sample_rows` documents, roughly balanced by language."""

    sample_rows: int = 4000
    excerpt_chars: int = 1000
    units: int = 8
    steps: int = 250
    segments_per_step: int = 96
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageTagger:
    """A trained model. `outputs` projects the forward and backward hidden states to logits over `languages`."""

    languages: tuple[str, ...]
    forward: Gru
    backward: Gru
    outputs: np.ndarray

    def label_bytes(self, text: str) -> list[str]:
        """Return the most probable language for each byte of the UTF-8 encoded text."""
        data = text.encode()
        predictions = self.probabilities(_split_segments([data])[0].T)[0].argmax(axis=0)
        return [self.languages[index] for index in predictions.T.ravel()[: len(data)]]

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over all its bytes."""
        segments, text_idx = _split_segments(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(segments), BATCH_SEGMENTS):
            inputs = np.ascontiguousarray(segments[start : start + BATCH_SEGMENTS].T)
            probabilities = self.probabilities(inputs)[0]
            probabilities *= (inputs != PAD_BYTE).astype(np.float32)
            np.add.at(
                sums,
                text_idx[start : start + BATCH_SEGMENTS],
                probabilities.sum(axis=1).T,
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def probabilities(
        self, inputs: np.ndarray, tapes: tuple = (None, None)
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return (language, step, batch) probabilities and each direction's flattened states, in its own step order."""
        initial_state = self.forward.at_rest(inputs.shape[1])
        fwd_states = self.forward.run(inputs, initial_state, tape=tapes[0]).reshape(
            -1, initial_state.shape[1]
        )
        bwd_states = self.backward.run(
            inputs[::-1], initial_state, tape=tapes[1]
        ).reshape(-1, initial_state.shape[1])
        shape = (len(self.languages), *inputs.shape)
        logits = (self.outputs[0] @ fwd_states.T).reshape(shape)
        logits += (self.outputs[1] @ bwd_states.T).reshape(shape)[:, ::-1]
        return softmax(logits), [fwd_states, bwd_states]

    def weights(self) -> list[np.ndarray]:
        return [*self.forward, *self.backward, self.outputs]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the cross-entropy loss summed over all bytes, each labelled like its segment."""
        tapes = ([], [])
        logit_grads, (fwd_states, bwd_states) = self.probabilities(inputs, tapes)
        logit_grads[labels, :, np.arange(len(labels))] -= 1
        logit_grads *= inputs != PAD_BYTE
        fwd_grads = logit_grads.reshape(len(logit_grads), -1)
        bwd_grads = logit_grads[:, ::-1].reshape(len(logit_grads), -1)
        shape = (*inputs.shape, -1)
        return [
            *self.forward.gradients(
                inputs, tapes[0], (fwd_grads.T @ self.outputs[0]).reshape(shape)
            ),
            *self.backward.gradients(
                inputs[::-1], tapes[1], (bwd_grads.T @ self.outputs[1]).reshape(shape)
            ),
            np.stack([fwd_grads @ fwd_states, bwd_grads @ bwd_states]),
        ]


def train_tagger(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageTagger:
    """Train the model with backpropagation through time on rows with `text` and `lang`.

    Rows with no language or no letters are ignored; if no rows remain, the tagger has no languages.
    Sampling is based on a hash of the text, so the result does not depend on partitioning.
    """
    sample = _sample_training_data(labelled_df, config)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    grus = [Gru.random(rng, 256, config.units) for _ in range(2)]
    output_weights = rng.normal(0, 0.3, (2, len(languages), config.units)).astype(
        np.float32
    )
    tagger = LanguageTagger(tuple(languages), *grus, output_weights)
    if len(languages) > 1:
        segments, text_idx = _split_segments(utf8_bytes(sample["excerpt"]))
        labels = labels[text_idx]
        sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])
        optimiser = Adam(tagger.weights())
        minibatches = rng.choice(
            len(labels), (config.steps, config.segments_per_step), p=sampling_probs
        )
        for step, batch_idx in enumerate(minibatches):
            learning_rate = config.rate * min(1, 2 - 2 * step / config.steps)
            optimiser.update(
                tagger.gradients(
                    np.ascontiguousarray(segments[batch_idx].T), labels[batch_idx]
                ),
                learning_rate,
            )
    return tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add or replace the predicted language, `lang_pred`, and its mean-pooled probability, `score`.

    Each row is scored independently on its full text alone, so null ids and duplicate rows are allowed.
    A null text, a text with no letters, or a tagger with no languages yields `und` with score 0. Ties go to the
    first language in code point order. Empty input returns an empty DataFrame.
    """
    if not tagger.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("lang string, score double")
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_by_text_size(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            probabilities = tagger.pooled(utf8_bytes(batch["text"]))
            predicted_langs = pa.array(tagger.languages).take(
                probabilities.argmax(axis=1)
            )
            yield pa.StructArray.from_arrays(
                [predicted_langs, probabilities.max(axis=1)], ["lang", "score"]
            )

    prediction = when(col("text").rlike(LETTER_PATTERN), predict(sanitized_text()))
    return repartition_small_scan(docs).withColumns(
        {
            "lang_pred": coalesce(prediction.lang, lit(UNDETERMINED)),
            "score": coalesce(prediction.score, lit(0.0)),
        }
    )


def filter_identified_languages(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows for which `identify_languages` predicts a language with at least `min_score`."""
    nested_df = docs.select("text", struct("*").alias("row"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(nested_df, tagger).where(is_identified).select("row.*")


def _split_segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded fixed-length segments, one per row, and return them with each row's text index."""
    counts = np.array([-(-len(text) // SEGMENT_BYTES) for text in texts], np.int64)
    padded = b"".join(
        text.ljust(count * SEGMENT_BYTES, bytes([PAD_BYTE]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(
        -1, SEGMENT_BYTES
    ), counts_to_run_ids(counts)


def _sample_training_data(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    hashed_df = labelled_df.select(
        "lang", sanitized_text(), xxhash64(lit(config.seed), "text").alias("draw")
    )
    start = (
        pmod("draw", greatest(length("text") - config.excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = substring("text", start, config.excerpt_chars).alias("excerpt")
    excerpts_df = hashed_df.where(col("text").rlike(LETTER_PATTERN)).select(
        "lang", "draw", excerpt
    )
    return balanced_sample(excerpts_df, "lang", col("draw"), config.sample_rows)
