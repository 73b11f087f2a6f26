"""Organisational structure inferred from ledger codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from ledgermill.operators.components import connected_components
from ledgermill.operators.joins import LookupTable
from ledgermill.schema import COMPANY, COST_CENTER, NO_COST_CENTER, PROFIT_CENTER
from ledgermill.sources.scratch import materialize


def group_profit_centers(ledger: DataFrame) -> DataFrame:
    """Group profit centres into connected components linked by shared cost centres.

    Each cost centre links its profit centres to the lowest one rather than pairwise, so a widely shared
    service centre adds only one edge per profit centre. The group key is the group's lowest profit centre.
    """
    center_mappings = materialize(
        ledger.select(PROFIT_CENTER, COST_CENTER, COMPANY).distinct(), "centres"
    )
    with_cost_center = center_mappings.filter(col(COST_CENTER) != NO_COST_CENTER)
    shared_cost_centers = (
        with_cost_center.groupBy(COST_CENTER)
        .agg(F.min(PROFIT_CENTER).alias("least_user"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = (
        LookupTable(shared_cost_centers, [COST_CENTER])
        .join_to(with_cost_center)
        .select(PROFIT_CENTER, "least_user")
    )
    components = connected_components(edges).withColumnRenamed("node", PROFIT_CENTER)
    members = (
        center_mappings.select(PROFIT_CENTER, COMPANY)
        .distinct()
        .join(components, PROFIT_CENTER, "left")
        .withColumn("group_key", coalesce("root", PROFIT_CENTER))
    )
    group_stats = members.groupBy("group_key").agg(
        count_distinct(PROFIT_CENTER).alias("group_size"),
        count_distinct(COMPANY).alias("group_companies"),
    )
    profit_centers = members.select(PROFIT_CENTER, "group_key").distinct()
    return (
        LookupTable(group_stats, ["group_key"])
        .join_to(profit_centers)
        .select(PROFIT_CENTER, *group_stats.columns)
    )
