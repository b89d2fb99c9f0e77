"""Reference implementations of the jobs in plain DuckDB SQL.

Each package's ``sql`` folder defines its jobs' expected output, favoring clarity over speed.
Tests compare the Spark jobs against these queries. The files support two header directives:

- ``-- uses: a, b`` lists other files to include as common table expressions;
- ``-- amounts: x, y`` lists the exact decimal columns that the job returns as doubles.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Return SQL file paths by name, from this package and any extra roots with the same layout."""
    roots = (_PACKAGE_DIR, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_query(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query. The input tables must already be registered by name."""
    files = find_sql_files(*extra_roots)
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in cte_bodies:
            sql = files[cte_name].read_text(encoding="utf-8")
            for dependency in _parse_header_field(sql, "uses"):
                add_cte(dependency)
            cte_bodies[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in cte_bodies.items()
    )
    amount_cols = _parse_header_field(cte_bodies[name], "amounts")
    double_casts = ", ".join(
        f"{column}::VARCHAR::DOUBLE AS {column}" for column in amount_cols
    )
    return f"WITH {ctes}\nSELECT * {f'REPLACE ({double_casts}) ' if amount_cols else ''}FROM {name}"


def _parse_header_field(sql: str, field: str) -> list[str]:
    lines = re.findall(rf"^-- {field}: (.*)$", sql, re.MULTILINE)
    return [name for line in lines for name in line.split(", ")]
