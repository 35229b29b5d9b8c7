"""CSV parsing for booking exports, shared by the loaders and the delivery checks to keep them consistent.

Each line is one record. A quoted field extends to its closing quote or the end of the line, and a doubled
quote inside it is an escaped quote. Backslash is not an escape character. Lines are split here because
Spark's CSV parser cannot count fields or distinguish a missing field from an empty one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from innmart.functions.text import keyword, sql_literal

# Values that represent null in exports, whether quoted or not.
NULL_MARKERS = ("NULL", "\\N")

# Matches a comma and the field after it. A quoted field is captured with its opening quote only.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+|[^,]*+)'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only whitespace."""
    return ~line.rlike(r"(?U)\S")


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a raw line into unquoted fields. Lines without quotes use a plain comma split."""
    record = strip_carriage_return(line)
    matches = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(matches, _unquote)).otherwise(
        split(record, ",")
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into lowercase column names, stripping any byte order mark, quotes and padding."""
    return transform(split_fields(regexp_replace(line, "^\ufeff", "")), keyword)


def value_at_sql(fields: str, index: str | int) -> str:
    """Return SQL for the field at a zero-based index: null for a null marker, empty if the index is out of range."""
    field = f"get({fields}, {index})"
    return f"IF({field} IN ({', '.join(map(sql_literal, NULL_MARKERS))}), NULL, coalesce({field}, ''))"
