"""Table definitions and storage layout for each layer."""

from pyspark.sql import SparkSession

from ledgermill.schema import (
    BRONZE_SCHEMA,
    COMPANY,
    LEDGER_CLUSTERING,
    MONTH,
    REJECT_SCHEMA,
    SILVER_SCHEMA,
)
from ledgermill.sources.tables import AppendTable, LoadTable, PartitionedTable

_SUMMARY_SCHEMA = (
    "month_start_date date, company_key string, business_area_key string, phase_code string, "
    "nb_lignes bigint, total_indicator_value double, avg_indicator_value double"
)


def bronze_table(spark: SparkSession, path: str) -> LoadTable:
    """Return the bronze table of all ingested export lines, with one directory per load."""
    return LoadTable(spark, path, BRONZE_SCHEMA)


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the ledger table, partitioned by month and clustered by company and profit centre."""
    return PartitionedTable(
        spark, path, SILVER_SCHEMA, MONTH, LEDGER_CLUSTERING, keeps_mark=True
    )


def reject_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the archive of rejected rows, with one directory per run."""
    return AppendTable(spark, path, REJECT_SCHEMA, keeps_mark=True)


def summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the budget summary table, partitioned by month for incremental refreshes."""
    return PartitionedTable(spark, path, _SUMMARY_SCHEMA, MONTH, (COMPANY,))
