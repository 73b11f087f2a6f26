"""Expose the stored models to SQL users and dashboards."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.models import MODELS, STAGING, Model
from ledgermill.plans.transform import build_control_aggregates, model_table
from ledgermill.plans.warehouse import Target, Warehouse
from ledgermill.schema import MONTH
from ledgermill.sources.inputs import BRONZE, read_input


def register_views(warehouse: Warehouse, inputs: Mapping[str, str]) -> None:
    """Register temporary views for the stored models and input tables, plus staging if bronze is an input."""
    spark = warehouse.spark
    for name in inputs:
        read_input(spark, inputs, name).createOrReplaceTempView(name)
    if BRONZE in inputs:
        stage_bronze(spark.table(BRONZE)).createOrReplaceTempView(STAGING.name)
    for model in MODELS.values():
        table = model_table(warehouse, model)
        if table.exists():
            table.read().createOrReplaceTempView(model.name)


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register the stored models in a catalog that was not used to build them, and return their names."""
    tables = [
        table
        for model in MODELS.values()
        if (table := model_table(warehouse, model)).exists()
    ]
    for table in tables:
        table.declare(table.catalog_name)
    return [table.catalog_name for table in tables]


def build_catalog_manifest(spark: SparkSession, target: Target) -> DataFrame:
    """Return control totals and month coverage for every model, reading each by its catalog name only."""

    def summarize_model(model: Model) -> DataFrame:
        namespace = target.namespace_for(model.namespace)
        df = spark.table(f"{namespace}.{model.name}")
        month = col(MONTH) if MONTH in df.columns else lit(None).cast("date")
        return df.agg(
            lit(model.name).alias("model"),
            lit(namespace).alias("namespace"),
            *build_control_aggregates(model.amount_column),
            count_distinct(month).alias("nb_months"),
            F.max(month).alias("last_month"),
        )

    return reduce(DataFrame.union, map(summarize_model, MODELS.values()))
