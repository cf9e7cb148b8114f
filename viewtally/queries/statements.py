"""Reference implementations of the queries in DuckDB SQL.

The statements favour clarity over performance so that they serve as an independent check.
A directive such as ``-- uses: a, b as c`` exposes the files ``a`` and ``b`` as CTEs named ``a``
and ``c``. Each CTE is visible to the declaring file and to the dependencies listed after it.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Build a self-contained SELECT for ``name`` over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str) -> None:
        sql = (_SQL_DIR / f"{file_stem}.sql").read_text(encoding="utf-8")
        for dep_name, dep_alias in re.findall(
            r"(\w+)(?: as (\w+))?", ",".join(_USES_PATTERN.findall(sql))
        ):
            add_cte(dep_name, dep_alias or dep_name)
        ctes.setdefault(alias, sql)

    add_cte(name, "result")
    cte_definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"
