"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_sql(name: str, *extra_folders: Path) -> str:
    """Load ``<name>.sql``, inlining the dependencies listed in its ``-- uses:`` lines as CTEs."""
    candidate_paths = (
        folder / f"{name}.sql" for folder in (*extra_folders, SQL_FOLDER)
    )
    path = next((path for path in candidate_paths if path.exists()), None)
    if path is None:
        raise FileNotFoundError(f"there is no statement called {name}")
    sql = path.read_text(encoding="utf-8")
    dependencies = ", ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
    if not dependencies:
        return sql
    ctes = (
        f"{cte_name} AS (\n{load_sql(cte_name, *extra_folders)})"
        for cte_name in dependencies.split(", ")
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n"
