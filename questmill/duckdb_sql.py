"""DuckDB reference queries that define the expected output of each entry point in tests.

Each query lives in a ``sql`` directory next to its entry point and reads the input tables as
views. A ``-- uses: a, b`` line declares dependencies on other queries, which can then be
referenced as tables.
"""

import re
from importlib.resources import files

_PACKAGES = ("questmill.plans", "questmill.streaming")


def load_sql_files() -> dict[str, str]:
    """Return the contents of every SQL file keyed by name, including helper queries."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in (files(package) / "sql").iterdir()
    }


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as CTEs."""
    sql_by_name = load_sql_files()

    def resolve_dependencies(cte: str) -> list[str]:
        deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", sql_by_name[cte], re.MULTILINE)),
        )
        return [
            *(resolved for dep in deps for resolved in resolve_dependencies(dep)),
            cte,
        ]

    cte_names = dict.fromkeys(resolve_dependencies(name))
    cte_sql = ",\n".join(f"{cte} AS (\n{sql_by_name[cte]})" for cte in cte_names)
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
