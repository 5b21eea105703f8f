"""Job registry and reference queries for the jobs that can be expressed in SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from shelfcast.plans import (
    evaluation,
    fact_file,
    facts,
    forecasting,
    full_run,
    ingest,
    inventory,
    models,
    preparation,
    reporting,
    statistics,
    steps,
    studies,
)
from shelfcast.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    full_run,
    fact_file,
    studies,
    ingest,
    facts,
    preparation,
    inventory,
    reporting,
    statistics,
    forecasting,
    evaluation,
    models,
    streaming_jobs,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def sql_definitions() -> dict[str, str]:
    """Return a standalone DuckDB query over the input tables for each job that has one.

    Queries are stored in ``sql/`` next to the jobs, one file per result. A file's ``-- uses:`` line
    lists its dependencies, which are included as CTEs. The queries detect NaN by string comparison
    because DuckDB infers from Parquet statistics that ``isnan`` is always false.
    """
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("shelfcast.plans", "shelfcast.streaming")
        for file in (files(package) / "sql").iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        deps = re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", queries[name], re.MULTILINE))
        )
        return [
            *(upstream for dep in deps for upstream in resolve_dependencies(dep)),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = (
            f"{cte} AS MATERIALIZED (\n{queries[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in JOBS if name in queries}
