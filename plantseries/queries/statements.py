"""Reference implementations of the built-in queries, in plain DuckDB SQL over the input tables.

The statements are written for clarity, not for speed, and share no code with the library, so the
tests use them as an independent check. A ``-- uses: a, b`` line declares a statement's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlStatements:
    """Registry of the SQL statements in this package's ``sql`` folder and any additional ``folders``."""

    def __init__(self, *folders: Path):
        search_paths = (Path(__file__).parent / "sql", *folders)
        self._files = {
            file.stem: file for folder in search_paths for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Build a self-contained statement with all its dependencies as common table expressions."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{query})"
            for cte_name, query in self._with_dependencies(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_dependencies(self, name: str) -> dict[str, str]:
        query = self._files[name].read_text(encoding="utf-8")
        ctes: dict[str, str] = {}
        for line in re.findall(r"^-- uses: (.*)$", query, flags=re.MULTILINE):
            for dependency in line.split(", "):
                ctes |= self._with_dependencies(dependency)
        return ctes | {name: query}
