"""Loader for the DuckDB reference `.sql` files used to cross-check query results."""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


class Statements:
    """Registry of SQL files in the given directories. One file can select from another by name."""

    def __init__(self, *folders: Path) -> None:
        self._files = {
            path.stem: path for folder in folders for path in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def text(self, name: str) -> str:
        """Build a self-contained SQL statement with all dependencies included as CTEs."""
        dependencies: dict[str, list[str]] = {}
        pending = [name]
        while pending:
            current = pending.pop()
            sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._body(current))
            dependencies[current] = [source for source in sources if source in self]
            pending += [
                source for source in dependencies[current] if source not in dependencies
            ]
        sorted_tables = TopologicalSorter(dependencies).static_order()
        ctes = [
            f"{table} AS MATERIALIZED (\n{self._body(table)})"
            for table in sorted_tables
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _body(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")
