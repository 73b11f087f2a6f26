"""Build the object listing and numbered line tables used by the file checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermill.sources.stored_files import list_files, read_file_lines


def list_objects(spark: SparkSession, bucket_paths: Mapping[str, str]) -> DataFrame:
    """List each bucket's files as ``bucket_name, object_name, size_bytes, updated_at`` without reading them."""
    listing_dfs = [
        list_files(spark, folder).select(lit(bucket).alias("bucket_name"), "*")
        for bucket, folder in bucket_paths.items()
    ]
    return reduce(DataFrame.union, listing_dfs).withColumnRenamed("name", "object_name")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as ``file_name, line_no, line_bytes``, numbering lines from 1 per file.

    Large files are read in parallel blocks. Lines are numbered within each block and offset by the line
    count of the preceding blocks, so no single task has to process an entire file.
    """
    lines_df = read_file_lines(list_files(spark, folder), folder)
    lines_before = F.sum("count").over(
        Window.partitionBy("name").orderBy("block")
    ) - col("count")
    offsets_df = (
        lines_df.groupBy("name", "block")
        .count()
        .withColumn("lines_before", lines_before)
    )
    joined_df = lines_df.join(offsets_df, ["name", "block"])
    return joined_df.selectExpr(
        "name AS file_name", "lines_before + place AS line_no", "line_bytes"
    )
