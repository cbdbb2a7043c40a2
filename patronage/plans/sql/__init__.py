"""Reference queries in plain DuckDB SQL that reproduce the results of the exact jobs from the input tables.

The queries favour readability over scalability, which makes them an independent check of the Spark plans. Each
file holds one SELECT and may reference any other by name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs in topological order."""
    query_names = set(names())
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            query_names & set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _text(current)))
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_text(cte)})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
