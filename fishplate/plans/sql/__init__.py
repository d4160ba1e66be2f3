"""Reference DuckDB SQL queries over the source tables, for the jobs that have exact results.

The queries favour clarity over speed, and the tests compare each job's output with its reference query.
``{{name}}`` in a query is replaced with the contents of ``shared/name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def definition(job_name: str) -> str:
    return expand_includes((_SQL_DIR / f"{job_name}.sql").read_text())


def expand_includes(query: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: definition(f"shared/{match[1]}").strip(), query
    )
