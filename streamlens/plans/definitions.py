"""Reference queries in plain DuckDB SQL that define the expected report results.

The queries in ``sql/`` favor simplicity over scalability, and the tests validate the reports against
them. A first line such as ``-- uses: log_lines`` declares dependencies on relations in ``sql/shared/``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_PREFIX = "-- uses:"


def list_defined_reports() -> list[str]:
    """Return the sorted names of the reports that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_report_sql(report_name: str) -> str:
    """Load a report's reference query as self-contained SQL that reads the input tables by name."""
    return with_shared_relations(
        (_SQL_DIR / f"{report_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_relations(query: str) -> str:
    """Prepend the shared relations a query depends on, directly or transitively, as CTEs."""
    relations: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        header = sql.lstrip().partition("\n")[0]
        for name in (
            header.removeprefix(_USES_PREFIX).split()
            if header.startswith(_USES_PREFIX)
            else []
        ):
            if name not in relations:
                body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
                resolve_dependencies(body)
                relations[name] = body

    resolve_dependencies(query)
    if not relations:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
