"""Built-in jobs over the standard tables.

Each job takes a Spark session and the directory containing the tables, and returns a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Where a job's result can be expressed in SQL, ``sql/<job>.sql`` holds a simple reference query in
DuckDB's dialect that is not designed to scale. The tests compare each job's output against it.
"""

import re
from importlib.resources import files

_SQL = files(__name__) / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)}}")


def load_result_sql(job_name: str) -> str:
    """Load a job's reference SQL, expanding each ``{{name}}`` include from ``sql/shared``."""

    def expand_includes(sql_file) -> str:
        return _INCLUDE.sub(
            lambda match: f"({expand_includes(_SQL / 'shared' / f'{match[1]}.sql')})",
            sql_file.read_text(encoding="utf-8"),
        )

    return expand_includes(_SQL / f"{job_name}.sql")


def jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return sorted(
        f.name.removesuffix(".sql") for f in _SQL.iterdir() if f.name.endswith(".sql")
    )
