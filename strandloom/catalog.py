"""Registry of jobs and the DuckDB reference SQL that defines their expected results."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from strandloom import plans, streaming


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public ``(spark, source, ...) -> DataFrame`` functions under ``plans`` and ``streaming``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs_by_name.update(inspect.getmembers(import_module(module.name), _is_job))
    return dict(sorted(jobs_by_name.items()))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")
    }


def has_result_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Results such as estimates and models cannot be expressed in SQL."""
    return name in _load_sql_files()


def build_result_sql(name: str, **overrides: str) -> str:
    """Build a single DuckDB query for a job's result, over views named after the input tables.

    A ``.sql`` file can select from other files by name, and these dependencies become CTEs. Override one with a
    ``-- using step = other`` directive or a keyword argument, so that variants of a job can share their SQL.
    """
    overrides = (
        dict(
            re.findall(
                r"^-- using (\w+) = (\w+)$", _load_sql_files()[name], re.MULTILINE
            )
        )
        | overrides
    )
    queries = _load_sql_files() | {
        cte: f"SELECT * FROM {replacement}" for cte, replacement in overrides.items()
    }
    deps, unvisited = {}, [name]
    while unvisited:
        current = unvisited.pop()
        deps[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[current])) & set(queries)
        )
        unvisited += [dep for dep in deps[current] if dep not in deps]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{queries[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
