"""End-to-end model runs and their data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.concurrency import run_concurrently
from ledgermill.operators.quality import run_checks
from ledgermill.operators.rejects import get_rejected_rows
from ledgermill.operators.silver import get_clean_keys
from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.models import MARTS, QUALITY_KPI, SILVER, SILVER_CHECKS, SUMMARY
from ledgermill.plans.quality_gate import run_quality_gate
from ledgermill.plans.transform import build_manifest, model_table, run_transform
from ledgermill.plans.warehouse import VALIDATION, Warehouse
from ledgermill.queries import gold
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import (
    read_bronze,
    read_ledger,
    read_staged,
    create_scratch_warehouse,
)
from ledgermill.schema import LEDGER_KEY
from ledgermill.sources.inputs import Inputs


def transform_run(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build all nine models from bronze with a full refresh, and return the manifest of output tables."""
    warehouse = create_scratch_warehouse(spark)
    run_transform(warehouse, read_bronze(spark, inputs), full_refresh=True)
    return build_manifest(warehouse)


def _manifest_row_sql(model: str, namespace: str, rows: str, amount: str) -> str:
    return f"""
        SELECT '{model}' AS model, '{namespace}' AS namespace, count(*) AS row_count,
               fsum(abs({amount})) FILTER (isfinite({amount})) AS control_total
        FROM ({rows})"""


TRANSFORM_RUN_SQL = (
    f"WITH budget_ledger AS MATERIALIZED {sql.SILVER}"
    + " UNION ALL ".join(
        _manifest_row_sql(*model_spec)
        for model_spec in (
            ("staging", "finances_objective_r", sql.STAGED, "indicator_value"),
            ("silver", "finances_objective_r", "FROM budget_ledger", "indicator_value"),
            ("rejects", "finances_objective_r", sql.REJECTS, "indicator_value"),
            (
                "gold_budget_summary",
                "mart_gold",
                gold.GOLD_BUDGET_SUMMARY_SQL,
                "total_indicator_value",
            ),
            (
                "gold_month_over_month_variance",
                "mart_gold",
                gold.GOLD_MONTH_OVER_MONTH_VARIANCE_SQL,
                "total_value",
            ),
            (
                "gold_top_accounts",
                "mart_gold",
                gold.GOLD_TOP_ACCOUNTS_SQL,
                "total_value",
            ),
            (
                "gold_profit_center_breakdown",
                "mart_gold",
                gold.GOLD_PROFIT_CENTER_BREAKDOWN_SQL,
                "total_value",
            ),
            (
                "gold_quality_kpi",
                "mart_gold",
                gold.GOLD_QUALITY_KPI_SQL,
                "NULL::DOUBLE",
            ),
            ("gold_anomalies", "mart_gold", gold.GOLD_ANOMALIES_SQL, "indicator_value"),
        )
    )
)


def ci_empty_run(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build and test all models on empty input alongside an existing ledger and summary.

    The returned row counts show that the validation target wrote only to its own namespace.
    """
    production = create_scratch_warehouse(spark)
    ledger = read_ledger(spark, inputs)
    run_concurrently(
        spark,
        lambda: model_table(production, SILVER).replace(ledger),
        lambda: model_table(production, SUMMARY).replace(SUMMARY.compute(ledger)),
    )
    validation = Warehouse(spark, production.root, VALIDATION, in_catalog=False)
    run_quality_gate(
        validation,
        run_transform(
            validation, read_bronze(spark, inputs), full_refresh=True, empty=True
        ),
    )
    return build_manifest(production).select("namespace", "model", "row_count")


CI_EMPTY_RUN_SQL = f"""
SELECT 'finances_objective_r' AS namespace, 'silver' AS model, count(*) AS row_count FROM budget_ledger
UNION ALL
SELECT 'mart_gold', 'gold_budget_summary', count(*) FROM ({gold.GOLD_BUDGET_SUMMARY_SQL})
UNION ALL
SELECT 'ci_validation', model, row_count
FROM (WITH budget_bronze AS (FROM main.budget_bronze LIMIT 0) FROM ({TRANSFORM_RUN_SQL}))
"""


def quality_test_suite(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the 19 data quality checks on the ledger and gold models, recording any failure in the run status."""
    bronze = read_bronze(spark, inputs)
    ledger = read_ledger(spark, inputs)
    staged = stage_bronze(bronze)
    models = {
        mart.name: mart.compute(ledger) for mart in MARTS if mart is not QUALITY_KPI
    }
    models[QUALITY_KPI.name] = QUALITY_KPI.compute(
        bronze, get_clean_keys(staged), get_rejected_rows(staged)
    )
    models[SILVER.name] = ledger
    return run_quality_gate(create_scratch_warehouse(spark), models).report.drop(
        "failing_rows"
    )


def _not_null_check_sql(model: str, rows: str, *columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{model}' AS model, 'not_null' AS test_name, '{column}' AS column_name,
                   count(*) AS failures, count(*) AS failing_rows
            FROM ({rows}) WHERE {column} IS NULL"""
        for column in columns
    )


def _unique_check_sql(model: str, rows: str, label: str, columns: str) -> str:
    return f"""SELECT '{model}', 'unique', '{label}', count(*), coalesce(sum(n), 0)::BIGINT
               FROM (SELECT count(*) AS n FROM ({rows}) GROUP BY {columns} HAVING n > 1)"""


_ALL_TESTS = (
    _not_null_check_sql("silver", "FROM budget_ledger", *LEDGER_KEY),
    _not_null_check_sql(
        "gold_budget_summary",
        gold.GOLD_BUDGET_SUMMARY_SQL,
        "month_start_date",
        "total_indicator_value",
    ),
    _not_null_check_sql(
        "gold_month_over_month_variance",
        gold.GOLD_MONTH_OVER_MONTH_VARIANCE_SQL,
        "month_start_date",
        "total_value",
    ),
    _not_null_check_sql(
        "gold_top_accounts",
        gold.GOLD_TOP_ACCOUNTS_SQL,
        "accounting_account_key",
        "rang",
    ),
    _not_null_check_sql(
        "gold_profit_center_breakdown",
        gold.GOLD_PROFIT_CENTER_BREAKDOWN_SQL,
        "month_start_date",
        "profit_center_key",
    ),
    _not_null_check_sql("gold_quality_kpi", gold.GOLD_QUALITY_KPI_SQL, "total_bronze"),
    _unique_check_sql("gold_top_accounts", gold.GOLD_TOP_ACCOUNTS_SQL, "rang", "rang"),
    _unique_check_sql("silver", "FROM budget_ledger", "ledger_key", sql.KEY),
)
QUALITY_TEST_SUITE_SQL = f"""
SELECT model, test_name, column_name, failures, failures = 0 AS passed FROM ({" UNION ALL ".join(_ALL_TESTS)})
"""


def staged_quality_tests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the ledger's nine data quality checks on staged rows to show what cleaning must remove."""
    return run_checks({SILVER.name: read_staged(spark, inputs)}, SILVER_CHECKS).drop(
        "model"
    )


STAGED_QUALITY_TESTS_SQL = f"""
WITH staged AS {sql.STAGED}
SELECT test_name, column_name, failures, failing_rows, failures = 0 AS passed
FROM ({_not_null_check_sql("staging", "FROM staged", *LEDGER_KEY)}
      UNION ALL {_unique_check_sql("staging", "FROM staged", "ledger_key", sql.KEY)})
"""
