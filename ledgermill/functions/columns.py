"""Small helpers for building expressions from column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if none of the named columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def sum_where(condition: Column, count: Column | str) -> Column:
    """Sum a count column over the rows that match the condition, returning zero if none match."""
    return F.sum(when(condition, as_column(count)).otherwise(0))


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns in a generator to block predicate pushdown below their computation.

    With a plain projection, a pushed-down filter inlines a copy of each expression. A long expression is
    then evaluated twice, and can make the generated method too large for the JVM to compile.
    """
    return inline(array(struct(*columns)))
