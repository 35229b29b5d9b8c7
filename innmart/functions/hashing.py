"""Row hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash that is sensitive to which columns are null. Spark's built-in hashes skip nulls."""
    return expr(f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})")
