"""DuckDB reference SQL that defines the expected result of each query.

Statements reference the stored tables by name and may declare dependencies on the first line: ``-- uses: a b``.
"""

from collections.abc import Sequence
from pathlib import Path

_USES_PREFIX = "-- uses:"


def _read_statement(name: str, extra_dirs: Sequence[Path]) -> tuple[list[str], str]:
    (path,) = [
        *Path(__file__).parent.glob(f"*/{name}.sql"),
        *(p for d in extra_dirs for p in d.glob(f"{name}.sql")),
    ]
    sql = path.read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    return (
        (first_line.removeprefix(_USES_PREFIX).split(), body)
        if sql.startswith(_USES_PREFIX)
        else ([], sql)
    )


def build_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for a query, including its dependencies as CTEs.

    ``extra_dirs`` contain additional statements, which may depend on the built-in ones.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            dependencies, sql = _read_statement(cte_name, extra_dirs)
            for dependency in dependencies:
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
