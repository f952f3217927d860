"""Reference versions of the queries as single DuckDB statements over the raw tables, to cross-check the Spark jobs.

A statement may reference any CTE defined in `terms.sql`. CTEs prefixed with `early_` include only the rows that landed
before the cutoff date.
"""

import inspect
import re
from pathlib import Path
from string import Template

from tiffin.plans import Query
from tiffin.plans.replay import CUTOFF

_CTE_PATH = Path(__file__).with_name("terms.sql")
_NO_SURROGATE_ID_MARKER = "-- Without the surrogate id"


def has_statement(query: Query) -> bool:
    return _path(query).exists()


def has_all_columns(query: Query) -> bool:
    """Return whether the query has a statement with every column. A first-line marker flags an omitted surrogate id."""
    return has_statement(query) and not body(query).startswith(_NO_SURROGATE_ID_MARKER)


def body(query: Query) -> str:
    return _path(query).read_text()


def statement(query: Query) -> str:
    return with_ctes(body(query))


def with_ctes(sql: str) -> str:
    """Prepend the CTEs that `sql` depends on, directly or transitively."""
    required_ctes, search_text = [], sql
    for name, definition in reversed(_load_cte_definitions().items()):
        if re.search(rf"\b{name}\b", search_text):
            required_ctes.insert(0, definition)
            search_text += "\n" + definition
    return (
        "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{sql})"
        if required_ctes
        else sql
    )


def _path(query: Query) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _load_cte_definitions() -> dict[str, str]:
    """Load the CTEs in `terms.sql` by name. They are separated by blank lines and may reference only earlier CTEs."""
    filters_by_prefix = {"": "true", "early_": f"landed_ts < '{CUTOFF}'"}
    definitions = (
        Template(block.strip()).safe_substitute(p=prefix, landed=landed_filter)
        for block in _CTE_PATH.read_text().split("\n\n")
        for prefix, landed_filter in filters_by_prefix.items()
    )
    return {
        re.search(r"^(\w+) AS ", definition, re.MULTILINE)[1]: definition
        for definition in definitions
    }
