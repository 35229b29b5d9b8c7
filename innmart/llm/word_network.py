"""A GRU language model that predicts the next symbol with a class-factored softmax.

Symbol `s` is member `s % members` of class `s // members`, and P(s) = P(class) * P(member | class). The cost of a
prediction is therefore the number of classes plus the class size, rather than their product (Goodman, "Classes for
fast maximum entropy training", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from innmart.llm.arrays import counts_to_offsets, counts_to_run_ids, ranges
from innmart.llm.recurrent import Adam, Gru, softmax

# Number of symbols whose predictions are computed in one batch when scoring.
SCORING_WINDOW = 8192


@dataclass(frozen=True)
class WordNetwork:
    """`end` is the end-of-document symbol and also the first input. Output weights hold biases in the last column."""

    end: int
    gru: Gru
    class_outputs: np.ndarray
    member_outputs: np.ndarray

    @classmethod
    def from_frequencies(
        cls, counts: np.ndarray, end_symbol: int, units: int, seed: int
    ) -> "WordNetwork":
        """Initialise a network to approximate the unigram `counts`, which are positive and indexed [class, member]."""
        rng = np.random.default_rng(seed)

        def init_layer(frequencies: np.ndarray) -> np.ndarray:
            weights = rng.normal(0, 0.05, (*frequencies.shape, units + 1))
            weights[..., -1] = np.log(
                frequencies / frequencies.sum(axis=-1, keepdims=True)
            )
            return weights.astype(np.float32)

        return cls(
            end_symbol,
            Gru.random(rng, counts.size, units),
            init_layer(counts.sum(axis=1)),
            init_layer(counts),
        )

    def weights(self) -> list[np.ndarray]:
        return [*self.gru, self.class_outputs, self.member_outputs]

    def flat(self) -> np.ndarray:
        return np.concatenate([weight.ravel() for weight in self.weights()])

    def with_flat(self, flat_weights: np.ndarray) -> "WordNetwork":
        """Return a network of the same shape with its own copy of `flat_weights`."""
        parts = np.split(
            flat_weights.copy(), np.cumsum([weight.size for weight in self.weights()])
        )
        inputs, feedback, *outputs = (
            part.reshape(weight.shape) for part, weight in zip(parts, self.weights())
        )
        return WordNetwork(self.end, Gru(inputs, feedback), *outputs)

    def learn(
        self, symbols: np.ndarray, optimiser: Adam, rate: float, lanes: int, window: int
    ) -> None:
        """Run one epoch of truncated backpropagation over concatenated documents, split into `lanes` sequences.

        The hidden state carries over from one window to the next, but gradients do not flow across windows.
        """
        lanes = max(1, min(lanes, len(symbols) // window))
        shape = (lanes, -(-len(symbols) // lanes))
        inputs, targets = (
            np.resize(sequence, shape).T.copy()
            for sequence in (np.roll(symbols, 1), symbols)
        )
        state = self.gru.at_rest(lanes)
        for start in range(0, len(targets), window):
            gradients, state = self.gradients(
                inputs[start : start + window], targets[start : start + window], state
            )
            optimiser.update(gradients, rate)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the gradients of a window's summed negative log-likelihood, and the final hidden state."""
        tape = []
        states = self.gru.run(inputs, state, self.end, tape)
        order, features, softmaxes = self._choices(
            states.reshape(targets.size, -1), targets.ravel()
        )
        d_features = np.zeros_like(features)
        d_outputs = []
        for rows, weights, d_logits, target_index in softmaxes:
            d_logits[target_index] -= 1
            d_outputs.append(d_logits @ features[rows])
            d_features[rows] += d_logits.T @ weights
        d_states = np.empty((targets.size, states.shape[2]), states.dtype)
        d_states[order] = d_features[:, :-1]
        d_gru = self.gru.gradients(
            inputs, tape, d_states.reshape(states.shape), self.end
        )
        return [*d_gru, d_outputs[0], np.stack(d_outputs[1:])], states[-1]

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood, carrying the hidden state through the whole document.

        Documents are batched in descending order of length, so the active sequences are always a prefix of the batch.
        """
        by_length = np.argsort(-lengths, kind="stable")
        starts = counts_to_offsets(lengths)[by_length]
        prev_symbols = np.roll(symbols, 1)
        n_active = np.searchsorted(-lengths[by_length], -np.arange(lengths.max()))
        splits = np.flatnonzero(np.diff(np.cumsum(n_active) // SCORING_WINDOW)) + 1
        state = self.gru.at_rest(len(lengths))
        totals = np.zeros(len(lengths))
        for first_step, batch_sizes in zip([0, *splits], np.split(n_active, splits)):
            batch_index = ranges(0, batch_sizes)
            positions = (
                starts[batch_index] + first_step + counts_to_run_ids(batch_sizes)
            )
            inputs = prev_symbols[positions]
            bounds = counts_to_offsets(batch_sizes).tolist()
            states = []
            for begin, end in zip(bounds, bounds[1:]):
                state = self.gru.step(inputs[begin:end], state[: end - begin])
                states.append(state)
            order, _, softmaxes = self._choices(
                np.concatenate(states), symbols[positions]
            )
            likelihood = np.ones(len(positions))
            for rows, _, probabilities, target_index in softmaxes:
                likelihood[rows] *= probabilities[target_index]
            totals[by_length] += np.bincount(
                batch_index[order], np.log(likelihood), len(lengths)
            )
        return totals

    def _choices(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Iterator[tuple]]:
        """Return the order that groups targets by class, the features in that order, and the required softmaxes.

        Each softmax is a tuple of its rows, its weights, its probabilities and the index of the targets within them.
        """
        order = np.argsort(targets, kind="stable")
        features = np.ones((len(order), states.shape[1] + 1), states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        classes, members = np.divmod(targets[order], self.member_outputs.shape[1])
        bounds = np.searchsorted(classes, np.arange(len(self.member_outputs) + 1))
        layers = [(slice(None), self.class_outputs, classes)]
        layers += [
            (slice(*span), weights, members)
            for *span, weights in zip(bounds, bounds[1:], self.member_outputs)
        ]
        softmaxes = (
            (
                rows,
                weights,
                softmax(weights @ features[rows].T),
                (labels[rows], np.arange(len(labels[rows]))),
            )
            for rows, weights, labels in layers
        )
        return order, features, softmaxes
