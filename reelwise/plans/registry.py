"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import (
    databases,
    files,
    models,
    monitoring,
    quality,
    recommendations,
    reports,
    segments,
    serving,
    streams,
)

_MODULES = (
    files,
    quality,
    reports,
    segments,
    models,
    recommendations,
    serving,
    streams,
    monitoring,
    databases,
)


@dataclass(frozen=True)
class Query:
    """A query function that takes `(spark, data_dir)`, and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The query's summary, taken from the first line of its docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
