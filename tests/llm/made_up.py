"""Synthetic test text in no real language, and reference implementations of logic shared by several operators."""

import random
import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "node",
    "line",
    "owner",
    "key",
    "size",
    "row",
    "row_id",
    "text_hash",
    "found",
    "score",
    "a.b",
    "_range",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, seed: object = 0) -> str:
    """Replace the words at the given positions with random words."""
    return " ".join(
        random_text((seed, n), 1) + "x" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(rows, schema).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text: str | None, word: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(word, (text or "").translate(_LOWER))


def word_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the smallest node in each node's connected component, computed by comparing all pairs."""
    roots = list(range(n_nodes))
    for i, j in combinations(range(n_nodes), 2):
        if roots[i] != roots[j] and has_edge(i, j):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots
