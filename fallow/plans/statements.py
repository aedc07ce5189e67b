"""Reference SQL implementations of the jobs, in the DuckDB dialect.

The queries favor clarity over scalability, and the tests compare each job's output with its query.
A file in `sql/` declares its dependencies with a `-- uses: one, other` line. Input tables must be
registered as views with matching names, and timestamps are timezone-naive UTC.
"""

from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in (Path(__file__).parent / "sql").rglob("*.sql")
}
_USES_PREFIX = "-- uses:"


def has_statement(job_name: str) -> bool:
    """Return whether the job has a reference query. Approximations and models have no exact SQL equivalent."""
    return job_name in _SQL_FILES


def build_statement(job_name: str) -> str:
    """Build a self-contained reference query for the job, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(job_name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {job_name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    resolved: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                resolved |= _resolve_dependencies(dependency.strip())
    return resolved | {name: sql}
