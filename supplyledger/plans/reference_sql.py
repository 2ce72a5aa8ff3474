"""Reference SQL of the staging tables, marts and several reports.

The ``sql/`` folder beside this module holds one DuckDB query per table or
report, written against the input tables and the other queries by name.
:func:`reference_sql` assembles a standalone query by placing the queries it
reads in front of it as common table expressions. Tests compare the Spark
jobs with these queries over the same input tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Input tables the queries read directly.
INPUT_TABLES = ("change_log", "tracer_products", "connector_heartbeats")


@cache
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _dependencies(name: str, known: frozenset[str]) -> list[str]:
    """The other queries that ``name`` reads as tables (after FROM or JOIN).

    Only table positions count, so a column that shares a query's name is
    not taken for a dependency.
    """
    text = re.sub(r"--[^\n]*", "", _body(name))
    read = set(re.findall(r"\b(?:FROM|JOIN)\s+([A-Za-z_][A-Za-z0-9_]*)", text, flags=re.IGNORECASE))
    return [n for n in known if n != name and n in read]


def reference_sql(name: str) -> str:
    """A standalone DuckDB query for ``name`` over the input tables."""
    known = frozenset(available())
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in sorted(_dependencies(n, known)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n).strip()}\n)" for n in order[:-1]]
    body = _body(name).strip()
    if not ctes:
        return body
    if body.upper().startswith("WITH ") or re.match(r"^(--[^\n]*\n)+WITH ", body):
        # Merge the query's own WITH list with the dependencies.
        head, _, rest = body.partition("WITH ")
        return f"{head}WITH {', '.join(ctes)},\n{rest}"
    return "WITH " + ",\n".join(ctes) + "\n" + body


# Shared building blocks that other queries read; not queries of their own.
HELPERS = ("facility_chain", "captured_topics")

# Queries registered for cross-checking: every table and report with a reference query.
REFERENCE_QUERIES = tuple(n for n in available() if n not in HELPERS)
