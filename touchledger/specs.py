"""Reference specifications of the queries in DuckDB SQL.

Each query module has a sibling ``sql`` directory with one file per relation: a single SELECT over
the warehouse tables and other relations. The specs are not built to scale and share no logic with
the Spark code, so they both document each query's semantics and independently verify its results.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_RELATION_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def read_relations(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Read the SQL of every relation in the packages under ``root``, keyed by relation name."""
    return {
        path.stem: path.read_text(encoding="utf-8") for path in root.glob("*/sql/*.sql")
    }


def resolve_dependencies(name: str, relations: Mapping[str, str]) -> dict[str, str]:
    """Return a relation and its transitive dependencies in topological order."""
    resolved: dict[str, str] = {}
    for dependency in _RELATION_NAME.findall(relations[name]):
        if dependency in relations and dependency not in resolved:
            resolved |= resolve_dependencies(dependency, relations)
    return resolved | {name: relations[name]}


def build_statement(name: str, relations: Mapping[str, str]) -> str:
    """Build a self-contained SQL statement that computes a relation from the warehouse tables."""
    dependencies = resolve_dependencies(name, relations)
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in dependencies.items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
