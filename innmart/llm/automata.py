"""Probabilistic automata learned from example strings by merging the states of their prefix tree.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method",
1994), processing the most frequently visited states first.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """Transition table: `moves[state]` maps a character or `END_SYMBOL` to (log2 probability, next state), from state 0."""

    moves: list[dict[str, tuple[float, int]]]

    def log2_probability(self, text: str) -> float:
        state, total = 0, 0.0
        for symbol in (*text, END_SYMBOL):
            if symbol not in self.moves[state]:
                return -math.inf
            log_prob, state = self.moves[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)
    visits: int = 0


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Merge each frontier state into the most likely compatible red (finalized) state, or promote it to red."""
    red_states = [_build_prefix_tree(examples)]
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].visits
        )
        state = parent.children[symbol]
        if compatible := [
            red for red in red_states if _are_compatible(red, state, hoeffding_factor)
        ]:
            parent.children[symbol] = max(
                compatible, key=lambda red: _log_likelihood(red, state)
            )
            _merge_subtree(parent.children[symbol], state)
        else:
            red_states.append(state)
    state_ids = {state: index for index, state in enumerate(red_states)}
    return Automaton(
        [
            {
                symbol: (
                    math.log2(count / state.visits),
                    state_ids[state.children.get(symbol, state)],
                )
                for symbol, count in state.counts.items()
            }
            for state in red_states
        ]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, END_SYMBOL):
            state.counts[symbol] += 1
            state.visits += 1
            if symbol != END_SYMBOL:
                state = state.children.setdefault(symbol, _State())
    return root


def _are_compatible(
    red_state: _State, subtree: _State, hoeffding_factor: float
) -> bool:
    """Check that symbol frequencies pass Hoeffding's test for these states and all pairs reached by the same suffix."""
    stack = [(red_state, subtree)]
    while stack:
        left, right = stack.pop()
        tolerance = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        if tolerance >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left.visits
                    - right.counts[symbol] / right.visits
                )
                > tolerance
            ):
                return False
        stack += [
            (left.children[symbol], child)
            for symbol, child in right.children.items()
            if symbol in left.children
        ]
    return True


def _log_likelihood(red_state: _State, state: _State) -> float:
    """Return the log-likelihood of `state`'s next symbols under `red_state`, smoothed to allow for unseen symbols."""
    probabilities = {
        symbol: (red_state.counts[symbol] + 0.01) / red_state.visits
        for symbol in state.counts
    }
    return sum(
        count * math.log(probabilities[symbol])
        for symbol, count in state.counts.items()
    )


def _merge_subtree(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        dest, source = stack.pop()
        dest.counts.update(source.counts)
        dest.visits += source.visits
        for symbol, child in source.children.items():
            if dest.children.setdefault(symbol, child) is not child:
                stack.append((dest.children[symbol], child))
