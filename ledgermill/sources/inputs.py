"""Readers for the five query input tables, each stored as a Parquet file or folder."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.schema import (
    BRONZE_SCHEMA,
    EXPORT_LINE_SCHEMA,
    LISTING_SCHEMA,
    NOTIFICATION_SCHEMA,
    SILVER_SCHEMA,
)
from ledgermill.sources.filesystem import FileSystem, literal_path
from ledgermill.sources.scans import read_in_small_splits, scan_parquet

BRONZE = "budget_bronze"
LEDGER = "budget_ledger"
EXPORT_LINES = "export_lines"
NOTIFICATIONS = "storage_notifications"
LISTING = "storage_objects"

INPUT_SCHEMAS = {
    BRONZE: BRONZE_SCHEMA,
    LEDGER: SILVER_SCHEMA,
    EXPORT_LINES: EXPORT_LINE_SCHEMA,
    NOTIFICATIONS: NOTIFICATION_SCHEMA,
    LISTING: LISTING_SCHEMA,
}

# Either a folder containing each table as ``<table>.parquet`` or a mapping of table names to paths.
Inputs = str | Mapping[str, str]


def input_path(inputs: Inputs, table: str) -> str:
    """Resolve the path of an input table."""
    if not isinstance(inputs, Mapping):
        return f"{inputs}/{table}.parquet"
    if table not in inputs:
        raise LookupError(f"no path was given for the input table {table}")
    return inputs[table]


def read_input(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, input_path(inputs, table), INPUT_SCHEMAS[table])


def stream_input(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(spark, input_path(inputs, table), INPUT_SCHEMAS[table])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or folder, regardless of its partitioning."""
    return scan_parquet(spark, [path], schema).select(*schema.fieldNames())


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single Parquet file, or all Parquet files found recursively under ``path``.

    Each micro-batch reads all available files, so an atomically published load is never split. If the table is
    partitioned by columns in ``schema``, at least one partition must exist before the stream starts.
    """
    source_path, fs = literal_path(path), FileSystem(spark, path)
    if not fs.is_folder(path):
        # The file source only accepts folders and globs, so wrap a single file name in a glob.
        folder, name = posixpath.split(source_path)
        source_path = posixpath.join(folder, f"{{{name}}}")
    options = {
        # Recursive lookup disables partition discovery, which would lose the partition column values.
        "recursiveFileLookup": set(fs.partition_columns(path)).isdisjoint(
            schema.fieldNames()
        ),
        # Moved files keep their modification time, and the default would skip files older than a week.
        "maxFileAge": "36500d",
    }
    df = read_in_small_splits(
        spark,
        lambda session: session.readStream.schema(schema)
        .options(**options)
        .parquet(source_path),
    )
    return df.select(*schema.fieldNames())
