"""DuckDB reference SQL for the queries, written independently of the Spark code and used to test it.

A query's reference SQL is `sql/<query>.sql` in its package. An `-- include <package>/<name>` line expands to the
contents of another SQL file, so logic shared by several queries is defined once.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^ *-- include (\w+)/(\w+)$", re.MULTILINE)


def sql_path(query: Callable) -> Path:
    """Return the path of the query's reference SQL, which exists only if the result can be expressed in SQL."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def _expand_includes(path: Path) -> str:
    root = Path(__file__).parent
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(root / match[1] / "sql" / f"{match[2]}.sql"),
        path.read_text("utf-8"),
    )


def expected_sql(query: Callable) -> str:
    """Return the expanded reference SQL. It omits non-deterministic columns such as surrogate keys and load times."""
    return _expand_includes(sql_path(query))
