"""Register external tables and views in the Spark catalog."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Register the Parquet folder at ``path`` as ``<namespace>.<table>``, sync its partitions and refresh it.

    The table is external, so the catalog never owns or deletes its files. An existing external table with a
    different schema or path is recreated. Any other conflicting object is left unchanged and raises ``ValueError``.
    """
    layout_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})"
        if partition_by
        else "OPTIONS (recursiveFileLookup true)"
    )
    description = f"{schema.simpleString()} at {path}"
    if (
        spark.catalog.tableExists(name)
        and (existing_table := spark.catalog.getTable(name)).description != description
    ):
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(
                f"the catalog already has a {existing_table.tableType.lower()} object named {name}"
            )
        log.warning("%s now stands for %s", name, path)
        spark.sql(f"DROP TABLE {name}")
    ensure_namespace(spark, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {layout_clause} COMMENT :what LOCATION :path",
        {"what": description, "path": path},
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def register_catalog_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace ``<namespace>.<view>`` as a persistent view, visible to all sessions using this catalog."""
    ensure_namespace(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create the namespace of a qualified name if it does not exist. Do nothing for unqualified names."""
    if namespace := name.rpartition(".")[0]:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
