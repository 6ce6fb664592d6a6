"""Reference SQL for the queries, run in DuckDB against views named after the input tables.

A statement may select from other statements by declaring them as dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def spec_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def spec_sql(name: str) -> str:
    """Build an executable query for the named statement, with its transitive dependencies as CTEs."""
    files = spec_files()
    statements: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        if cte_name not in statements:
            statement = files[cte_name].read_text(encoding="utf-8")
            for dependency in (
                ", ".join(USES.findall(statement)).replace(",", " ").split()
            ):
                add_with_dependencies(dependency)
            statements[cte_name] = statement

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
