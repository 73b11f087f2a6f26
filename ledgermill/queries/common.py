"""Input readers and scratch table helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.layers import silver_table
from ledgermill.plans.warehouse import Warehouse
from ledgermill.sources.inputs import BRONZE, LEDGER, Inputs, read_input
from ledgermill.sources.scratch import make_scratch_path
from ledgermill.sources.tables import PartitionedTable, overwrite_table


def read_bronze(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_input(spark, inputs, BRONZE)


def read_staged(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return stage_bronze(read_bronze(spark, inputs))


def read_ledger(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_input(spark, inputs, LEDGER)


def make_scratch_table_path(spark: SparkSession, table_name: str) -> str:
    """Return a path for a new table in its own scratch directory."""
    return f"{make_scratch_path(spark, table_name)}/{table_name}"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse for trial runs that leaves the main warehouse's catalog entries untouched."""
    return Warehouse(spark, make_scratch_path(spark, "warehouse"), in_catalog=False)


def copy_ledger(spark: SparkSession, inputs: Inputs) -> PartitionedTable:
    """Copy the input ledger into a scratch silver table and return that table."""
    silver = silver_table(spark, make_scratch_table_path(spark, "silver"))
    silver.replace(read_ledger(spark, inputs))
    return silver


def write_scratch_table(df: DataFrame, table_name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back."""
    return overwrite_table(df, make_scratch_table_path(df.sparkSession, table_name))
