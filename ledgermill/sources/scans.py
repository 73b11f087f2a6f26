"""Parquet scans with a capped split size, regardless of the session configuration.

Before a shuffle into more than 200 partitions, Spark buffers each task's scan output and spills what does not
fit. Code columns compress so well that a default split expands to gigabytes in that buffer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.session import (
    get_setting_as_bytes,
    clone_session,
    in_session,
    get_rows_per_task,
)
from ledgermill.sources.filesystem import FileSystem, literal_path

_STORED_BYTES_PER_ROW = 16
_MIN_SPLIT_BYTES = 1 << 15
_MAX_FILES_PER_SPLIT = 32


def scan_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None,
    *extra_columns: Column,
    **options: str | bool
) -> DataFrame:
    """Read Parquet paths on one file system and add ``extra_columns``, which may reference ``_metadata``."""

    def read(session: SparkSession) -> DataFrame:
        reader = session.read if schema is None else session.read.schema(schema)
        df = reader.options(**options).parquet(*map(literal_path, paths))
        return df.select("*", *extra_columns) if extra_columns else df

    fs = FileSystem(spark, paths[0])
    total_bytes = sum(fs.bytes_below(path) for path in paths if fs.exists(path))
    return (
        read_in_small_splits(spark, read)
        if total_bytes > _get_split_bytes(spark)
        else read(spark)
    )


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call a batch or streaming ``read_fn`` with splits sized to the target rows per task. Row groups stay intact.

    A scan uses the split size of the session that opened the files, so a clone is used and ``spark`` is unchanged.
    """
    split_bytes = _get_split_bytes(spark)
    upper_bounds = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // _MAX_FILES_PER_SPLIT,
    }
    overrides = {
        key: str(min(max_bytes, get_setting_as_bytes(spark, key)))
        for key, max_bytes in upper_bounds.items()
    }
    with in_session(read_fn(clone_session(spark, overrides)), spark) as df:
        return df.select("*")


def _get_split_bytes(spark: SparkSession) -> int:
    return max(get_rows_per_task(spark) * _STORED_BYTES_PER_ROW, _MIN_SPLIT_BYTES)
