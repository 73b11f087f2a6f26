"""Registry of queries and their reference SQL, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgermill.queries import (
    cleaning,
    codes,
    diagnostics,
    estimates,
    files,
    gold,
    reports,
    revisions,
    runs,
    streams,
)
from ledgermill.sources.inputs import Inputs

Query = Callable[[SparkSession, Inputs], DataFrame]

_MODULES = (
    files,
    cleaning,
    gold,
    runs,
    diagnostics,
    codes,
    revisions,
    reports,
    streams,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
