"""DuckDB reference queries used to test job results.

Each ``.sql`` file contains one query over the input tables. A query can select from other queries
by name if it declares them on its first line, for example ``-- uses: clean_bids, clean_auctions``.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = _read_sql(name).partition("\n")[0]
    if not header.startswith(_DEPENDENCY_PREFIX):
        return []
    direct_deps = header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
    return list(
        dict.fromkeys(
            query_name
            for dep in direct_deps
            for query_name in [*_resolve_dependencies(dep), dep]
        )
    )


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    filenames = (entry.name for entry in files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a standalone statement for the named query, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
