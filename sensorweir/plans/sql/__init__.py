"""DuckDB reference queries for the jobs, written against views named after the input tables.

The queries use plain windows and joins, without the jobs' optimizations for large data, so they
serve as an independent check and as documentation. They assume strict JSON in payloads.
"""

import re
from importlib import resources

# Columns that depend on how a run was batched and are omitted from the job's reference query.
NONDETERMINISTIC_COLUMNS = {"compact_landed_table": ("files_before", "files_after")}

_SQL_DIR = resources.files(__name__)


def list_sql_jobs() -> list[str]:
    """List the jobs that have an exact SQL equivalent."""
    return sorted(_load_statements(_SQL_DIR))


def build_job_sql(job: str) -> str:
    """Build the job's SQL, prepending the CTEs it depends on from the `shared` directory."""
    shared_ctes = _load_statements(_SQL_DIR / "shared")
    required_ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_ctes(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    job_sql = (_SQL_DIR / f"{job}.sql").read_text()
    collect_ctes(job_sql)
    if not required_ctes:
        return job_sql
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{job_sql})"


def _load_statements(directory) -> dict[str, str]:
    files = [file for file in directory.iterdir() if file.name.endswith(".sql")]
    return {file.name.removesuffix(".sql"): file.read_text() for file in files}
