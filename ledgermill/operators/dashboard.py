"""The three dashboard panels. They read the gold budget summary, never the ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc, lit, row_number

from ledgermill.functions.amounts import total
from ledgermill.schema import COMPANY, MONTH


def _budget_aggregates() -> list[Column]:
    return [
        total("total_indicator_value").alias("total_budget"),
        coalesce(F.sum("nb_lignes"), lit(0)).alias("nb_lignes"),
    ]


def total_budget(summary: DataFrame) -> DataFrame:
    """Return a single row with the signed total and row count of the whole ledger."""
    return summary.agg(*_budget_aggregates())


def monthly_trend(summary: DataFrame) -> DataFrame:
    """Return the signed total and row count for each month with data, oldest first."""
    return summary.groupBy(MONTH).agg(*_budget_aggregates()).orderBy(MONTH)


def top_companies(summary: DataFrame, top: int = 15) -> DataFrame:
    """Return the ``top`` companies by signed total, ranked from 1. Ties are broken by ascending company code."""
    sort_order = (desc("total_spend"), asc(COMPANY))
    company_spend = summary.groupBy(COMPANY).agg(
        total("total_indicator_value").alias("total_spend")
    )
    top_spenders = company_spend.orderBy(*sort_order).limit(top)
    return top_spenders.withColumn(
        "rang", row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    )


def build_panels(summary: DataFrame) -> DataFrame:
    """Union the three panels into one table with columns ``panel, label, total_value, rang``."""
    total_panel = total_budget(summary).selectExpr(
        "'total'", "'all'", "total_budget", "NULL"
    )
    month_panel = monthly_trend(summary).selectExpr(
        "'month'", f"left(string({MONTH}), 7)", "total_budget", "NULL"
    )
    company_panel = top_companies(summary).selectExpr(
        "'company'", COMPANY, "total_spend", "rang"
    )
    return (
        total_panel.union(month_panel)
        .union(company_panel)
        .toDF("panel", "label", "total_value", "rang")
    )
