"""Queries for the gold tables and the dashboard built on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.concurrency import run_concurrently
from ledgermill.operators import dashboard
from ledgermill.operators.gold import budget_summary
from ledgermill.operators.rejects import get_rejected_rows
from ledgermill.operators.silver import get_clean_keys
from ledgermill.operators.staging import stage_bronze
from ledgermill.plans import models
from ledgermill.plans.layers import summary_table
from ledgermill.plans.summary import merge_and_refresh
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import (
    read_bronze,
    copy_ledger,
    read_ledger,
    read_staged,
    write_scratch_table,
    make_scratch_table_path,
)
from ledgermill.schema import MONTH
from ledgermill.sources.inputs import Inputs


def _rebuild_mart(mart: models.Mart, *sources: DataFrame) -> DataFrame:
    return mart.presented(write_scratch_table(mart.compute(*sources), mart.name))


def gold_budget_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the row count, total and mean amount by month, company, business area and phase."""
    return _rebuild_mart(models.SUMMARY, read_ledger(spark, inputs))


GOLD_BUDGET_SUMMARY_SQL = f"SELECT * FROM {sql.summary_sql('budget_ledger')}"


def gold_month_over_month_variance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each business area's monthly total with its most recent prior month that has data."""
    return _rebuild_mart(models.VARIANCE, read_ledger(spark, inputs))


GOLD_MONTH_OVER_MONTH_VARIANCE_SQL = f"""
WITH totals AS (
    SELECT month_start_date, company_key, business_area_key, {sql.exact_sum_sql("indicator_value")} AS total_value
    FROM budget_ledger GROUP BY ALL
)
SELECT this.*, earlier.total_value AS previous_month_value, this.total_value - earlier.total_value AS variance_amount,
       variance_amount / nullif(abs(earlier.total_value), 0) AS variance_pct
FROM totals this ASOF LEFT JOIN totals earlier
  ON this.company_key = earlier.company_key AND this.business_area_key = earlier.business_area_key
 AND this.month_start_date > earlier.month_start_date
"""


def gold_top_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 20 account and company pairs by total absolute amount, including ties."""
    return _rebuild_mart(models.TOP_ACCOUNTS, read_ledger(spark, inputs))


GOLD_TOP_ACCOUNTS_SQL = f"""
WITH pairs AS (
    SELECT accounting_account_key, company_key, fsum(indicator_value) AS total_value,
           {sql.exact_sum_sql("abs(indicator_value)")} AS total_absolute_value, count(*) AS nb_lignes
    FROM budget_ledger GROUP BY ALL
),
leading_totals AS (SELECT max(total_absolute_value, 20) FROM pairs)
SELECT *, list_position((FROM leading_totals), total_absolute_value)::BIGINT AS rang FROM pairs WHERE rang > 0
"""


def gold_profit_center_breakdown(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each profit center's monthly total and the percentage of its rows with no cost center."""
    return _rebuild_mart(models.BREAKDOWN, read_ledger(spark, inputs))


GOLD_PROFIT_CENTER_BREAKDOWN_SQL = """
SELECT *, ((2000 * nb_lignes_ncc + nb_lignes) // (2 * nb_lignes)) / 10 AS pct_ncc
FROM (
    SELECT month_start_date, company_key, profit_center_key, count(*) AS nb_lignes,
           fsum(indicator_value) AS total_value, count(*) FILTER (cost_center_key = 'NCC') AS nb_lignes_ncc
    FROM budget_ledger GROUP BY ALL
)
"""


def gold_quality_kpi(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return row counts for bronze and the rebuilt ledger and rejects, with reject and deduplication rates."""
    bronze = read_bronze(spark, inputs)
    staged = stage_bronze(bronze)
    return _rebuild_mart(
        models.QUALITY_KPI, bronze, get_clean_keys(staged), get_rejected_rows(staged)
    ).drop("_computed_at")


GOLD_QUALITY_KPI_SQL = f"""
WITH volumes AS (
    SELECT count(*) AS total_bronze, (SELECT count(*) FROM {sql.SILVER}) AS total_silver_valide,
           (SELECT count(*) FROM {sql.REJECTS}) AS total_rejets
    FROM budget_bronze
)
SELECT *, ((20000 * total_rejets + total_bronze) // nullif(2 * total_bronze, 0)) / 100 AS taux_rejet_pct,
       ((20000 * (total_bronze - total_silver_valide) + total_bronze) // nullif(2 * total_bronze, 0)) / 100
           AS taux_deduplication_pct
FROM volumes
"""


def gold_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return ledger rows whose absolute amount is over 10 standard deviations above the mean, largest first."""
    return _rebuild_mart(models.ANOMALIES, read_ledger(spark, inputs))


GOLD_ANOMALIES_SQL = f"""
SELECT month_start_date, company_key, cost_center_key, profit_center_key, accounting_account_key, indicator_value,
       _source_file
FROM budget_ledger WHERE abs(indicator_value) > {sql.outlier_threshold_sql("budget_ledger")}
"""


def gold_summary_incremental_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run a merge and return the summary. Only the affected months are recomputed and flagged ``refreshed``."""
    summary = summary_table(spark, make_scratch_table_path(spark, models.SUMMARY.name))
    silver, _ = run_concurrently(
        spark,
        lambda: copy_ledger(spark, inputs),
        lambda: summary.replace(budget_summary(read_ledger(spark, inputs))),
    )
    refreshed_months = merge_and_refresh(
        read_staged(spark, inputs), silver, summary, run_id="first-merge"
    )
    return summary.read().withColumn(
        "refreshed", col(MONTH).cast("string").isin(refreshed_months)
    )


GOLD_SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
SELECT *, month_start_date IN (SELECT month_start_date FROM {sql.NEXT_MERGE}) AS refreshed
FROM {sql.summary_sql(sql.MERGED)}
"""


def dashboard_total_budget(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the total budget KPI from the gold summary."""
    return dashboard.total_budget(budget_summary(read_ledger(spark, inputs)))


DASHBOARD_TOTAL_BUDGET_SQL = "SELECT fsum(indicator_value) AS total_budget, count(*) AS nb_lignes FROM budget_ledger"


def dashboard_monthly_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the total budget by month from the gold summary."""
    return dashboard.monthly_trend(budget_summary(read_ledger(spark, inputs)))


DASHBOARD_MONTHLY_TREND_SQL = """
SELECT month_start_date, fsum(indicator_value) AS total_budget, count(*) AS nb_lignes FROM budget_ledger GROUP BY ALL
"""


def dashboard_top_companies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 15 companies by spend from the gold summary."""
    return dashboard.top_companies(budget_summary(read_ledger(spark, inputs)))


DASHBOARD_TOP_COMPANIES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_spend DESC, company_key) AS rang
FROM (SELECT company_key, {sql.exact_sum_sql("indicator_value")} AS total_spend FROM budget_ledger GROUP BY ALL)
ORDER BY rang LIMIT 15
"""
