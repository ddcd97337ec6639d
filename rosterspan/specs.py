"""Reference SQL for validating query results against DuckDB.

Each package keeps its specs in its ``sql`` folder, one file per result. They favour readability
over performance. A file declares its dependencies with a ``-- uses: a, b`` line.
"""

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_specs(extra_folders: Iterable[Path] = ()) -> dict[str, str]:
    """Load self-contained DuckDB queries over the source tables, keyed by result name."""
    queries = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    }
    return {name: _inline_dependencies(name, queries) for name in queries}


def _inline_dependencies(name: str, queries: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            dep
            for line in _USES_PATTERN.findall(queries[current])
            for dep in line.split(", ")
        ]
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    ctes = (
        f"{cte} AS MATERIALIZED (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
