"""Reports and extracts of the ledger for controllers and auditors."""

import secrets
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ledgermill.analysis import extracts, reports
from ledgermill.functions.dates import MONTH_COLUMNS
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import read_ledger, write_scratch_table
from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.inputs import Inputs

# Spark redacts a config value from logs when its key contains "secret".
MASKING_SECRET_SETTING = "spark.ledgermill.masking.secret"

_DATED = "(SELECT *, year(month_start_date)::INT AS budget_year FROM budget_ledger)"


def calendar_month_variance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the variance against the previous calendar month, treating missing months as zero."""
    return reports.calendar_variance(read_ledger(spark, inputs))


CALENDAR_MONTH_VARIANCE_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(month_start_date), max(month_start_date), INTERVAL 1 MONTH))::DATE
               AS month_start_date,
           company_key, business_area_key
    FROM budget_ledger GROUP BY company_key, business_area_key
),
totals AS (
    SELECT calendar.*, count(indicator_value) > 0 AS has_rows,
           coalesce({sql.exact_sum_sql("indicator_value")}, 0) AS total_value
    FROM calendar LEFT JOIN budget_ledger USING (month_start_date, company_key, business_area_key) GROUP BY ALL
)
SELECT *, lag(total_value) OVER months AS previous_month_value, total_value - previous_month_value AS variance_amount,
       variance_amount / nullif(abs(previous_month_value), 0) AS variance_pct
FROM totals WINDOW months AS (PARTITION BY company_key, business_area_key ORDER BY month_start_date)
"""


def year_to_date_vs_prior_year(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each profit center's year-to-date budget with the same period of the prior year."""
    return reports.year_to_date(read_ledger(spark, inputs))


YEAR_TO_DATE_VS_PRIOR_YEAR_SQL = """
WITH totals AS (
    SELECT company_key, profit_center_key, phase_code, month_start_date, fsum(indicator_value) AS total_value
    FROM budget_ledger GROUP BY ALL
)
SELECT this.*,
       fsum(span.total_value) FILTER (year(span.month_start_date) = year(this.month_start_date)) AS ytd_value,
       fsum(span.total_value) FILTER (year(span.month_start_date) = year(this.month_start_date) - 1) AS prior_ytd_value
FROM totals this JOIN totals span USING (company_key, profit_center_key, phase_code)
WHERE month(span.month_start_date) <= month(this.month_start_date) GROUP BY ALL
"""


def budget_subtotals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up the annual budget with subtotals from profit center to group level."""
    return reports.subtotals(read_ledger(spark, inputs))


BUDGET_SUBTOTALS_SQL = f"""
SELECT budget_year, phase_code,
       CASE WHEN company_key IS NULL THEN 'group' WHEN business_area_key IS NULL THEN 'company'
            WHEN profit_center_key IS NULL THEN 'business_area' ELSE 'profit_center' END AS level_name,
       company_key, business_area_key, profit_center_key, count(*) AS nb_lignes, fsum(indicator_value) AS total_value,
       count(DISTINCT accounting_account_key) AS nb_accounts
FROM {_DATED} GROUP BY budget_year, phase_code, ROLLUP (company_key, business_area_key, profit_center_key)
"""


def annual_budget_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pivot the annual budget for each company and account into one column per month."""
    return reports.annual_matrix(read_ledger(spark, inputs))


_MONTH_TOTALS = (
    f"fsum(indicator_value) FILTER (month(month_start_date) = {month_number}) AS {name}"
    for month_number, name in MONTH_COLUMNS.items()
)
ANNUAL_BUDGET_MATRIX_SQL = f"""
SELECT budget_year, phase_code, company_key, accounting_account_key, {", ".join(_MONTH_TOTALS)},
       fsum(indicator_value) AS year_total
FROM {_DATED} GROUP BY ALL
"""


def phase_comparison(
    spark: SparkSession, inputs: Inputs, base_phase: str = reports.BUDGET_PHASE
) -> DataFrame:
    """Compare each reforecast with ``base_phase`` (the budget by default), aggregated by company and account."""
    return reports.compare_phases(read_ledger(spark, inputs), base_phase)


PHASE_COMPARISON_SQL = f"""
WITH matched AS (
    SELECT *, max(indicator_value) FILTER (phase_code = 'BUD') OVER figure AS base FROM {_DATED}
    WINDOW figure AS (PARTITION BY {sql.KEY.replace("phase_code, ", "")})
)
SELECT budget_year, phase_code, company_key, accounting_account_key, count(base) AS matched_rows,
       count(*) - count(base) AS unmatched_rows, coalesce(fsum(base), 0) AS base_value,
       fsum(if(base IS NULL, 0, indicator_value)) AS phase_value,
       coalesce(fsum(indicator_value - base), 0) AS variance_amount,
       fsum(if(base IS NULL, indicator_value, 0)) AS unmatched_value
FROM matched WHERE phase_code <> 'BUD' GROUP BY ALL
"""


def top_cost_centers_per_company(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 20 cost centers by absolute amount per company and budget year, excluding ``NCC``."""
    return reports.top_cost_centers(read_ledger(spark, inputs))


TOP_COST_CENTERS_PER_COMPANY_SQL = f"""
SELECT *, rank() OVER (company ORDER BY round(total_absolute_value, 3) DESC) AS rang,
       total_absolute_value / nullif(sum(total_absolute_value) OVER company, 0) AS company_share
FROM (
    SELECT budget_year, company_key, cost_center_key, fsum(abs(indicator_value)) AS total_absolute_value,
           count(*) AS nb_lignes
    FROM {_DATED} WHERE cost_center_key <> 'NCC' GROUP BY ALL
)
WINDOW company AS (PARTITION BY budget_year, company_key) QUALIFY rang <= 20
"""


def variance_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the three accounts that contribute most to each month-over-month variance."""
    return reports.largest_movements(read_ledger(spark, inputs))


VARIANCE_DRIVERS_SQL = """
WITH steps AS (
    SELECT *, lag(this_month) OVER (PARTITION BY company_key, business_area_key ORDER BY this_month) AS previous_month
    FROM (SELECT DISTINCT month_start_date AS this_month, company_key, business_area_key FROM budget_ledger)
    QUALIFY previous_month IS NOT NULL
),
movements AS (
    SELECT this_month, company_key, business_area_key, accounting_account_key,
           fsum(if(month_start_date = this_month, indicator_value, 0)) AS total_value,
           fsum(if(month_start_date = previous_month, indicator_value, 0)) AS previous_month_value
    FROM steps JOIN budget_ledger USING (company_key, business_area_key)
    WHERE month_start_date IN (this_month, previous_month) GROUP BY ALL
)
SELECT this_month AS month_start_date, * EXCLUDE (this_month),
       round(total_value - previous_month_value, 3) AS variance_amount,
       row_number() OVER (
           PARTITION BY this_month, company_key, business_area_key
           ORDER BY abs(variance_amount) DESC, accounting_account_key
       ) AS rang
FROM movements WHERE variance_amount <> 0 QUALIFY rang <= 3
"""


def account_concentration(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank all account and company pairs by total absolute amount, with their cumulative share of the budget."""
    return reports.concentration(read_ledger(spark, inputs))


ACCOUNT_CONCENTRATION_SQL = """
SELECT *, row_number() OVER heaviest AS rang,
       sum(total_absolute_value) OVER heaviest / nullif(sum(total_absolute_value) OVER (), 0) AS cumulative_share
FROM (
    SELECT accounting_account_key, company_key, round(fsum(abs(indicator_value)), 3) AS total_absolute_value
    FROM budget_ledger GROUP BY ALL
)
WINDOW heaviest AS (ORDER BY total_absolute_value DESC, accounting_account_key, company_key)
"""


def incomplete_budget_years(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the budget lines with missing months in a budget year."""
    return reports.incomplete_years(read_ledger(spark, inputs))


INCOMPLETE_BUDGET_YEARS_SQL = f"""
SELECT {sql.LINE}, budget_year, len(months)::INT AS months_present,
       list_filter(range(1, 13), lambda m: NOT list_contains(months, m))::INT[] AS missing_months, total_value
FROM (
    SELECT {sql.LINE}, budget_year, list(month(month_start_date)) AS months, fsum(indicator_value) AS total_value
    FROM {_DATED} GROUP BY ALL HAVING count(*) < 12
)
"""


def audit_sample(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a monetary unit sample of 25 draws per company, weighted by absolute amount."""
    return extracts.sample_monetary_units(read_ledger(spark, inputs))


AUDIT_SAMPLE_SQL = f"""
WITH placed AS (
    SELECT *, sum(weight) OVER (company ORDER BY {sql.KEY}) AS reached, sum(weight) OVER company AS whole
    FROM (SELECT *, ceil(abs(indicator_value))::HUGEINT AS weight FROM budget_ledger)
    WINDOW company AS (PARTITION BY company_key)
),
drawn AS (
    SELECT {sql.KEY}, indicator_value, len(list_filter(
        range(1, 50, 2), lambda odd: 50 * (reached - weight) < odd * whole AND odd * whole <= 50 * reached
    ))::INT AS hits
    FROM placed
)
SELECT * FROM drawn WHERE hits > 0
"""


def masked_ledger_copy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write and return a shareable copy of the ledger, with each amount perturbed by up to 5%.

    The secret comes from the session config ``spark.ledgermill.masking.secret``. If unset, a random secret
    is generated once and saved with owner-only permissions in ``_ledgermill`` under ``spark.sql.warehouse.dir``.
    """
    secret = spark.conf.get(MASKING_SECRET_SETTING, None) or _get_or_create_secret(
        spark
    )
    return write_scratch_table(
        extracts.mask_amounts(read_ledger(spark, inputs), secret), "masked_ledger"
    )


def _get_or_create_secret(spark: SparkSession) -> str:
    secret_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_ledgermill"
    fs = FileSystem(spark, secret_dir)
    secret_path = f"{secret_dir}/masking_secret.json"
    if not fs.exists(secret_path):
        fs.make_private_folder(secret_dir)
        # If a concurrent job created the secret first, use that one.
        with suppress(FileExistsError):
            fs.write_json(secret_path, secrets.token_hex(32))
    return fs.read_json(secret_path)
