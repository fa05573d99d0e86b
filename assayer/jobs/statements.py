"""Load the reference ``.sql`` queries that define each job's result independently of Spark."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return SQL statements keyed by file stem, ready to run against views of the input tables.

    A file can depend on other files by listing them in a ``-- uses: a, b`` comment. Dependencies
    are inlined as CTEs.
    """
    search_dirs = [Path(__file__).parent, *extra_dirs]
    queries = {
        path.stem: path.read_text("utf-8")
        for root in search_dirs
        for path in root.rglob("*.sql")
    }

    def inline_dependencies(name: str) -> str:
        deps = [
            dep.strip()
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(",")
        ]
        if not deps:
            return queries[name]
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{inline_dependencies(dep)})" for dep in deps
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})\n"

    return {name: inline_dependencies(name) for name in sorted(queries)}
