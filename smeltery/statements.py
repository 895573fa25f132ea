"""Reference implementations of the warehouse queries in DuckDB SQL.

The queries live in each package's ``sql`` folder. They are written for clarity, not for scale,
and are used to validate the Spark jobs on data that fits on one machine.
"""

import re
from importlib import resources


def build_sql_statement(package: str, name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies inlined as CTEs."""
    folder = resources.files(f"smeltery.{package}") / "sql"
    queries = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[query_name]):
            if table in queries and table not in ctes:
                add_cte(table)
        ctes[query_name] = queries[query_name]

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
