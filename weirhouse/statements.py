"""Reference queries for job outputs, written in DuckDB SQL.

A ``.sql`` file next to a job computes its result from the raw logs independently of the job's
code, so the two can be cross-checked on data that fits on one machine. A file may select from
other files by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Build a standalone query over views named after the raw logs, with dependencies as CTEs."""
    queries = _files()
    dependencies = {}
    unvisited = [name]
    while unvisited:
        cte_name = unvisited.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[cte_name])
        dependencies[cte_name] = sorted(queries.keys() & referenced_tables)
        unvisited += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
