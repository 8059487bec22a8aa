"""Registry of jobs and reports, and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from duebook import models, plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all public functions with the signature `(spark, source, ...)`, keyed by name."""
    registry = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_module_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "source"]:
                    registry[name] = member
    return {name: job for name, job in registry.items() if not name.startswith("_")}


def get_job_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default parameters, or None if there is none.

    The query comes from the `<NAME>_SQL` constant in the job's module or from the file `<name>.sql`. In both,
    `{{other}}` expands to the contents of `other.sql` in parentheses.
    """
    sql = getattr(
        inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None
    ) or _load_sql_files().get(job.__name__)
    return sql and _expand_sql_includes(sql)


def _expand_sql_includes(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({_expand_sql_includes(_load_sql_files()[match[1]])})",
        sql,
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
