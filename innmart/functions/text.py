"""Small text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def keyword(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, for comparison with an English keyword.

    Unlike `lower`, this avoids loading the Unicode case tables, which saves seconds in each new JVM.
    """
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def sql_literal(value: str) -> str:
    """Quote `value` as a Spark SQL string literal. Braces are escaped too, so they are not parsed as placeholders."""
    escaped = "".join(
        f"\\u{ord(char):04x}" if char in "\\'{}" else char for char in value
    )
    return f"'{escaped}'"
