"""Batch and streaming readers that parse tab-separated export files into bronze rows."""

import fnmatch
import posixpath
import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, decode, get, lit

from ledgermill.functions.columns import pushdown_barrier
from ledgermill.functions.export_fields import (
    EXPORT_ENCODING,
    unquote_field,
    has_content,
    parse_amount,
    split_fields,
)
from ledgermill.schema import BRONZE_SCHEMA, EXPORT_SCHEMA, SOURCE_FILE, INGESTED_AT
from ledgermill.sources.arriving_files import stream_file_lines
from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.stored_files import list_files, read_file_lines

INGESTION_JOB = "bronze_pl_ingestion"


def split_input_path(input_path: str) -> tuple[str, str]:
    """Split ``pending/plan_*.csv`` or ``pending/plan.csv`` in two. A bare folder stands for its ``*.csv``."""
    folder, name = posixpath.split(input_path)
    return (
        (folder or ".", name)
        if "*" in name or name.lower().endswith(".csv")
        else (input_path, "*.csv")
    )


def read_exports(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Apply ``parse_export_lines`` to files directly in ``folder`` that match ``pattern`` as a glob or exact name.

    ``_source_file`` is prefixed with the folder's base name, as in ``pending/plan.csv``.
    """
    matches_pattern = col("name").rlike(_glob_to_regex(pattern)) | (
        col("name") == pattern
    )
    lines_df = read_file_lines(
        list_files(spark, folder, recursive=False).filter(matches_pattern), folder
    )
    return parse_export_lines(lines_df, _build_source_file_column(spark, folder))


def stream_exports(spark: SparkSession, folder: str, log_folder: str) -> DataFrame:
    """Stream exports like ``read_exports``, but search recursively and match the extension case-insensitively."""
    return parse_export_lines(
        stream_file_lines(spark, folder, log_folder),
        _build_source_file_column(spark, folder),
    )


def parse_export_lines(lines_df: DataFrame, source_file: Column) -> DataFrame:
    """Parse ``line_bytes`` into the ten export columns and add ``_source_file``.

    Lines with only spaces and tabs are skipped. Short lines are padded with nulls, extra fields are dropped
    and unparseable amounts become null, so a malformed line never fails a load.
    """
    decoded_line = decode("line_bytes", EXPORT_ENCODING).alias("line")
    non_blank_df = lines_df.select(
        source_file.alias(SOURCE_FILE), pushdown_barrier(decoded_line)
    ).filter(has_content("line"))
    fields_df = non_blank_df.select(
        SOURCE_FILE, split_fields(col("line")).alias("fields")
    )
    columns = [
        unquote_field(get("fields", index)).alias(name)
        for index, name in enumerate(EXPORT_SCHEMA.names)
    ]
    return fields_df.select(*columns, SOURCE_FILE).withColumn(
        "raw_value", parse_amount("raw_value")
    )


def with_load_metadata(
    df: DataFrame, load_time: datetime | Column, job_name: str = INGESTION_JOB
) -> DataFrame:
    """Add the ingestion timestamp and job name to export rows and select the bronze columns."""
    return df.withColumns(
        {INGESTED_AT: lit(load_time), "_ingestion_job": lit(job_name)}
    ).select(*BRONZE_SCHEMA.names)


def _glob_to_regex(pattern: str) -> str:
    if brace_match := re.search(r"\{([^{}]*)\}", pattern):
        prefix = pattern[: brace_match.start()]
        suffix = pattern[brace_match.end() :]
        return "|".join(
            _glob_to_regex(prefix + option + suffix)
            for option in brace_match[1].split(",")
        )
    # Python's end-of-string anchor ``\Z`` is ``\z`` in Java.
    return "^" + fnmatch.translate(pattern).removesuffix(r"\Z") + r"\z"


def _build_source_file_column(spark: SparkSession, folder: str) -> Column:
    return concat(
        lit(posixpath.basename(FileSystem(spark, folder).qualified(folder)) + "/"),
        "name",
    )
