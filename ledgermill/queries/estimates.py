"""Queries based on sketches and ML models. Results are approximate, so most have no reference SQL."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermill.analysis import sketches
from ledgermill.analysis.similar_files import find_similar_files
from ledgermill.learning.anomalies import score_anomalies
from ledgermill.learning.expected_amount import predict_amounts
from ledgermill.learning.phasing import cluster_phasing
from ledgermill.learning.revision_risk import score_revision_risk
from ledgermill.learning.trend import backtest_forecast, fit_trends
from ledgermill.queries.common import (
    read_bronze,
    read_ledger,
    read_staged,
    make_scratch_table_path,
)
from ledgermill.sources.inputs import Inputs
from ledgermill.sources.tables import AppendTable


def approx_amount_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median and upper quantiles of absolute amounts per company, to help choose thresholds."""
    return sketches.estimate_amount_quantiles(read_bronze(spark, inputs))


def approx_distinct_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate per-load and cumulative distinct key counts from one stored sketch per load."""
    table = AppendTable(
        spark,
        make_scratch_table_path(spark, "key_sketches"),
        sketches.KEY_SKETCH_SCHEMA,
    )
    return sketches.estimate_key_growth(
        sketches.sketch_new_loads(read_staged(spark, inputs), table)
    )


def approx_frequent_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the companies, accounts and centres that appear in at least one percent of bronze rows."""
    return sketches.find_frequent_codes(read_bronze(spark, inputs))


APPROX_FREQUENT_CODES_SQL = """
SELECT column_name, code, count(*) AS estimated_rows
FROM budget_bronze UNPIVOT (code FOR column_name IN (raw_company, raw_account, raw_entity_org, raw_profit_center))
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM budget_bronze)
"""


def approx_similar_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find pairs of export files with nearly identical key sets, where one supersedes the other."""
    return find_similar_files(read_staged(spark, inputs))


def budget_trend_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a linear trend to each profit centre's monthly budget."""
    return fit_trends(read_ledger(spark, inputs))


BUDGET_TREND_FIT_SQL = """
WITH totals AS (
    SELECT company_key, profit_center_key, phase_code, month_start_date, fsum(indicator_value) AS y
    FROM budget_ledger GROUP BY ALL
),
points AS (
    SELECT *, min(month_start_date) OVER (PARTITION BY company_key, profit_center_key, phase_code) AS first_month,
           date_diff('month', first_month, month_start_date) AS x
    FROM totals
)
SELECT company_key, profit_center_key, phase_code, first_month, count(*) AS nb_months,
       regr_slope(y, x) AS slope_per_month, regr_intercept(y, x) AS intercept,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS next_month_value
FROM points GROUP BY ALL HAVING count(*) >= 12
"""


def monthly_budget_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backtest a forecast of the ledger's last six months against actual totals, per company and business area."""
    return backtest_forecast(read_ledger(spark, inputs))


def phasing_profile_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group budget lines into six clusters by how their amounts are distributed over the year."""
    return cluster_phasing(read_ledger(spark, inputs))


def revision_risk_model(
    spark: SparkSession,
    inputs: Inputs,
    train_before: datetime = datetime(2026, 9, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the revision probability of each amount redelivered since ``train_before``."""
    return score_revision_risk(read_staged(spark, inputs), train_before)


def expected_amount_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each amount in the latest budget year alongside a prediction based on earlier years."""
    return predict_amounts(read_ledger(spark, inputs))


def learned_anomaly_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute an anomaly score for each ledger row from its codes, amount, seasonality and revisions."""
    return score_anomalies(read_ledger(spark, inputs), read_staged(spark, inputs))
