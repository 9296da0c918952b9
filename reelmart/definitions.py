"""Reference SQL definitions of tables and reports.

Each package's ``sql`` folder defines the expected output of its jobs in DuckDB SQL, written for
readability rather than scale. DuckDB sorts nulls last in both directions, as do the reports. The tests
validate the Spark jobs against these definitions.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return all SQL definitions by name. A definition may reference raw tables and other definitions."""
    return {
        file.stem: file.read_text("utf-8")
        for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_sql_definition(job_name: str) -> str | None:
    """Return the SQL definition of a job's output, or None if it has none. Load jobs use their table's definition."""
    return definitions().get(job_name) or definitions().get(
        job_name.removeprefix("load_")
    )


def build_standalone_sql(sql: str) -> str:
    """Build a query that depends only on raw tables by prepending the definitions it references as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if name in definitions() and name not in dependencies:
                collect_dependencies(definitions()[name])
                dependencies[name] = definitions()[name]

    collect_dependencies(sql)
    ctes = [
        f"{name} AS (\n{statement})"
        for name, statement in [*dependencies.items(), ("result", sql)]
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
