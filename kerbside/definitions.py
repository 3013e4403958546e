"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the ``sql`` directory next to its query. They are written for clarity rather
than scale, and the tests compare the Spark jobs against them. A statement declares the statements
it depends on in a ``-- uses: a, b`` line. A ``{name}`` placeholder inlines another statement so
that it runs against tables redefined by the enclosing one.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def get_sql_definition(name: str) -> str:
    """Build a self-contained statement for ``name`` that reads views named after the tables."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = _USES_PATTERN.search(_load_statements()[current])
        dependencies[current] = uses_match.group(1).split(", ") if uses_match else []
        pending.extend(dependencies[current])

    def build_cte(name: str) -> str:
        body = _PLACEHOLDER_PATTERN.sub(
            lambda match: get_sql_definition(match.group(1)), _load_statements()[name]
        )
        return f"{name} AS MATERIALIZED (\n{body})"

    ctes = ",\n".join(map(build_cte, TopologicalSorter(dependencies).static_order()))
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
