"""Reference SQL implementations of the jobs, which the tests run in DuckDB.

Each package has one file per query in its ``sql`` directory. Queries read the extracts as tables of the same name,
and a ``$name`` placeholder references the result of another query.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def definition(name: str) -> str:
    """Load the named query with its dependencies inlined as subqueries."""
    (sql_path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_definitions(sql_path.read_text(encoding="utf-8"))


def expand_definitions(query: str) -> str:
    template = Template(query)
    return template.substitute(
        {name: f"(\n{definition(name)})" for name in template.get_identifiers()}
    )
