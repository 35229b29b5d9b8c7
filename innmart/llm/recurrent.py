"""A batched gated recurrent unit (GRU) over symbol sequences, with backpropagation and an optimiser.

The cell follows Cho et al. (2014), but replaces tanh and the sigmoid with softsign, which costs a quarter as much.
Arrays are indexed by time step, sequence and hidden unit; weights are ordered update gate, reset gate, candidate.
"""

from typing import NamedTuple

import numpy as np

from innmart.llm.arrays import run_starts


class Gru(NamedTuple):
    """GRU weights: `inputs` holds the per-symbol input weights, biases included; `feedback` the recurrent weights."""

    inputs: np.ndarray
    feedback: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator, vocab_size: int, units: int) -> "Gru":
        """Initialise small random weights, with update gates biased for memory spans of a few to a few dozen steps."""
        inputs = rng.normal(0, 0.3, (3, vocab_size, units))
        inputs[0] -= np.geomspace(0.2, 12, units)
        return cls(
            inputs.astype(np.float32),
            rng.normal(0, 0.3 / units**0.5, (3, units, units)).astype(np.float32),
        )

    def at_rest(self, batch_size: int) -> np.ndarray:
        return np.zeros((batch_size, self.feedback.shape[1]), self.feedback.dtype)

    def step(
        self, symbols: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the next hidden state of each sequence, appending the activations `gradients` needs to `tape`."""
        input_proj = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.feedback
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        gates /= 2 * np.abs(gates) + 2
        gates += 0.5
        candidate += gates[1] * hidden_proj[2]
        candidate /= np.abs(candidate) + 1
        if tape is not None:
            tape.append((state, gates, candidate, hidden_proj[2]))
        return state + gates[0] * (candidate - state)

    def run(
        self,
        symbols: np.ndarray,
        state: np.ndarray,
        reset_symbol: int = -1,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return the hidden state after every step. A sequence's state is zeroed before it reads `reset_symbol`."""
        states = np.empty((len(symbols), *state.shape), state.dtype)
        state = state.copy()
        for t, step_symbols in enumerate(symbols):
            if reset_symbol >= 0:
                state[step_symbols == reset_symbol] = 0
            states[t] = state = self.step(step_symbols, state, tape)
        return states

    def gradients(
        self,
        symbols: np.ndarray,
        tape: list,
        d_states: np.ndarray,
        reset_symbol: int = -1,
    ) -> "Gru":
        """Backpropagate through a `run` recorded on `tape`, given the loss gradient for each hidden state."""
        batch_size, units = d_states.shape[1:]
        d_input_proj = np.empty((len(symbols), batch_size, 3, units), d_states.dtype)
        d_feedback = np.zeros_like(self.feedback)
        d_state = self.at_rest(batch_size)
        feedback_t = self.feedback.transpose(0, 2, 1).copy()
        d_proj = np.empty((3, batch_size, units), d_states.dtype)
        for t in reversed(range(len(symbols))):
            prev_state, gates, candidate, hidden_proj = tape[t]
            d_state += d_states[t]
            d_candidate = d_state * gates[0]
            d_proj[2] = d_candidate * np.square(1 - np.abs(candidate))
            d_proj[0], d_proj[1] = (
                d_state * (candidate - prev_state),
                d_proj[2] * hidden_proj,
            )
            d_proj[:2] *= 2 * np.square(0.5 - np.abs(gates - 0.5))
            d_input_proj[t] = d_proj.transpose(1, 0, 2)
            d_proj[2] *= gates[1]
            d_feedback += prev_state.T @ d_proj
            d_state += (d_proj @ feedback_t).sum(axis=0) - d_candidate
            if reset_symbol >= 0:
                d_state[symbols[t] == reset_symbol] = 0
        order = np.argsort(symbols, axis=None, kind="stable")
        sorted_symbols = symbols.ravel()[order]
        starts = run_starts(sorted_symbols)
        d_inputs = np.zeros_like(self.inputs)
        sums = np.add.reduceat(
            d_input_proj.reshape(-1, 3 * units).take(order, axis=0), starts
        )
        d_inputs[:, sorted_symbols[starts]] = sums.reshape(-1, 3, units).transpose(
            1, 0, 2
        )
        return Gru(d_inputs, d_feedback)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax over the first axis, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(
        self, weights: list[np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self.weights = weights
        self.decays = betas
        self.steps = 0
        self.moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def update(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        beta1, beta2 = self.decays
        step_size = (
            learning_rate * (1 - beta2**self.steps) ** 0.5 / (1 - beta1**self.steps)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            self.weights, gradients, self.moments, strict=True
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
