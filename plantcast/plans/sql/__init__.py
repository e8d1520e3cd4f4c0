"""DuckDB SQL reference implementations that the tests compare each job against. Not optimized for scale.

Each file contains one SELECT. An optional first line `-- uses: a, b` lists the files whose results it reads as tables.
"""

from graphlib import TopologicalSorter
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses: "


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the full SQL statement for the named query over the input tables, with its dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        cte_name = pending.pop()
        queries[cte_name] = files(__name__).joinpath(f"{cte_name}.sql").read_text()
        first_line = queries[cte_name].partition("\n")[0]
        dependencies[cte_name] = (
            first_line.removeprefix(_DEPENDENCY_PREFIX).split(", ")
            if first_line.startswith(_DEPENDENCY_PREFIX)
            else []
        )
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in queries
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
