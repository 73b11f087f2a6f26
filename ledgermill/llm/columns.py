"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    lit,
    lpad,
    make_valid_utf8,
    struct,
    transform,
    unhex,
    xxhash64,
)

from ledgermill.functions.columns import as_column

ROW = "row"


def pack(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in the ``ROW`` struct to avoid name collisions with ``temp_columns``."""
    return df.select(
        struct("*").alias(ROW),
        *[value.alias(name) for name, value in temp_columns.items()]
    )


def unpack(packed_df: DataFrame, results: Mapping[str, Column | str]) -> DataFrame:
    """Select the original columns followed by ``results``. A result replaces any column of the same name."""
    columns = {
        name.lower(): col(ROW)[name].alias(name)
        for name in packed_df.schema[ROW].dataType.names
    }
    columns |= {
        name.lower(): as_column(value).alias(name) for name, value in results.items()
    }
    return packed_df.select(*columns.values())


def digest(*values: Column | str) -> Column:
    """Return a null-aware 128-bit hash of the values. A 64-bit hash would collide across billions of rows."""
    parts = [
        part for value in map(as_column, values) for part in (value.isNull(), value)
    ]
    return unhex(
        concat(*[lpad(F.hex(xxhash64(lit(salt), *parts)), 16, "0") for salt in (1, 2)])
    )


def id_sort_key(row_id: Column, *tie_breakers: Column | str) -> Column:
    """Return a struct that sorts rows by id, nulls last. The id is available as its ``id`` field."""
    return struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), *tie_breakers)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per element in an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )
