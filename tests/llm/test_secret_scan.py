"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import math
import random
import string

import pytest

from innmart.llm.automata import infer_automaton

RNG = random.Random(1)


def random_token(prefix: str, alphabet: str, length: int) -> str:
    return prefix + "".join(RNG.choices(alphabet, k=length))


def test_state_merging_recovers_a_grammar_with_a_loop():
    def generate_example() -> str:
        return "id-" + "".join(
            RNG.choice("ab") + RNG.choice("01")
            for _ in iter(lambda: RNG.random() < 0.25, True)
        )

    automaton = infer_automaton([generate_example() for _ in range(2_000)])
    assert len(automaton.moves) == 5
    assert all(
        sum(2**log2_prob for log2_prob, _ in transitions.values()) == pytest.approx(1)
        for transitions in automaton.moves
    )
    assert automaton.log2_probability("id-" + "a1b0" * 30) == pytest.approx(
        60 * math.log2(0.75 / 4) - 2, rel=0.05
    )
    assert [
        automaton.log2_probability(text) for text in ("id-a", "id-0a", "a1", "")
    ] == [-math.inf] * 4
