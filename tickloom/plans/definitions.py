"""Reference DuckDB SQL definitions of the queries, which the tests compare the Spark results against.

These statements favour readability over scalability. ``{{name}}`` expands to the fragment
``shared/name.sql`` in parentheses, and ``{{name text}}`` also substitutes the text for its ``$1``.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent
FRAGMENT_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        path.stem for path in FOLDER.glob("*/*.sql") if path.parent.name != "shared"
    )


def load_sql_definition(query_name: str) -> str:
    """Load a query's SQL and expand its fragments. The SQL expects views named after the input tables."""
    (path,) = FOLDER.glob(f"*/{query_name}.sql")
    return _expand_fragments(path.read_text(encoding="utf-8"))


def _expand_fragments(sql: str) -> str:
    def render_fragment(match: re.Match) -> str:
        fragment_sql = (FOLDER / "shared" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"({_expand_fragments(fragment_sql.replace('$1', match[2]))})"

    return FRAGMENT_PATTERN.sub(render_fragment, sql)
