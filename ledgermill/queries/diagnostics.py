"""Diagnostics for bronze cleaning: duplicates, outliers and reconciliation between layers."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.analysis import duplicates, extremes, reconciliation
from ledgermill.analysis.clipping import clip_outliers
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import read_ledger, read_staged, write_scratch_table
from ledgermill.sources.inputs import Inputs


def duplicate_key_diagnosis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find duplicate keys in bronze and classify them as identical or revised."""
    return duplicates.find_duplicate_keys(read_staged(spark, inputs))


DUPLICATE_KEY_DIAGNOSIS_SQL = f"""
SELECT {sql.KEY}, count(*) AS nb_lignes, count(DISTINCT _source_file) AS nb_files,
       count(DISTINCT _ingested_at) AS nb_loads,
       coalesce(list_sort(list(indicator_value) FILTER (isfinite(indicator_value))), []) AS amounts,
       count(DISTINCT indicator_value) FILTER (isfinite(indicator_value)) AS distinct_amounts,
       if(distinct_amounts > 1, 'revised', 'identical') AS kind
FROM {sql.COMPLETE_KEY_ROWS} GROUP BY {sql.KEY} HAVING nb_lignes > 1
"""


def dedup_tie_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find keys with conflicting amounts in their latest load."""
    return duplicates.find_tie_conflicts(read_staged(spark, inputs))


DEDUP_TIE_CONFLICTS_SQL = f"""
SELECT {sql.KEY}, _ingested_at, count(*) AS tied_rows, count(DISTINCT _source_file) AS tied_files,
       min(indicator_value) AS min_value, max(indicator_value) AS max_value
FROM (FROM {sql.INLIERS} QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY {sql.KEY}))
GROUP BY ALL HAVING count(DISTINCT indicator_value) > 1
"""


def extreme_total_isolation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find totals per account and company that exceed the outlier threshold, each with its largest row."""
    return extremes.find_extreme_totals(read_staged(spark, inputs))


EXTREME_TOTAL_ISOLATION_SQL = f"""
WITH totals AS (
    SELECT accounting_account_key, company_key, fsum(abs(indicator_value)) AS total_absolute_value,
           count(*) AS nb_lignes, count(DISTINCT _source_file) AS nb_files
    FROM {sql.VALID_ROWS} GROUP BY ALL HAVING total_absolute_value > {sql.SILVER_THRESHOLD}
)
SELECT DISTINCT ON (accounting_account_key, company_key) totals.*, indicator_value AS largest_value,
       abs(indicator_value) / total_absolute_value AS largest_share, _source_file, month_start_date, cost_center_key
FROM totals JOIN {sql.VALID_ROWS} USING (accounting_account_key, company_key)
ORDER BY abs(indicator_value) DESC, indicator_value DESC, _source_file, month_start_date, cost_center_key
"""


def offsetting_outlier_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find pairs of outliers on different accounts that offset each other to within one percent."""
    return extremes.find_offsetting_pairs(read_staged(spark, inputs))


OFFSETTING_OUTLIER_PAIRS_SQL = f"""
WITH outliers AS (FROM {sql.VALID_ROWS} WHERE abs(indicator_value) > {sql.SILVER_THRESHOLD})
SELECT DISTINCT _source_file, month_start_date, cost_center_key,
       p.accounting_account_key AS positive_account, p.indicator_value AS positive_value,
       n.accounting_account_key AS negative_account, n.indicator_value AS negative_value,
       positive_value + negative_value AS net_value
FROM outliers p JOIN outliers n USING (_source_file, month_start_date, cost_center_key)
WHERE positive_value > 0 AND negative_value < 0 AND positive_account <> negative_account
  AND abs(net_value) <= 0.01 * greatest(positive_value, -negative_value)
"""


def outlier_limits_by_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the silver and reject outlier thresholds per load, and count the rows they classify differently."""
    return extremes.compute_limits_by_load(read_staged(spark, inputs))


OUTLIER_LIMITS_BY_LOAD_SQL = f"""
WITH sizes AS (
    SELECT _ingested_at, if(isfinite(indicator_value), abs(indicator_value), NULL) AS finite,
           if({sql.HAS_COMPLETE_KEY}, finite, NULL) AS usable
    FROM {sql.STAGED}
),
limits AS (
    SELECT _ingested_at, count(usable) AS usable_rows, avg(usable) AS avg_abs_value,
           stddev_samp(usable) AS stddev_abs_value, avg_abs_value + 10 * stddev_abs_value AS silver_limit,
           avg(finite) + 10 * stddev_samp(finite) AS reject_limit
    FROM sizes GROUP BY _ingested_at
)
SELECT limits.*, count(*) FILTER (usable > silver_limit) AS rows_above,
       count(*) FILTER ((usable > silver_limit) <> (usable > reject_limit)) AS rows_between
FROM limits JOIN sizes USING (_ingested_at) GROUP BY ALL
"""


def account_robust_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find per-account outliers in the ledger using the median absolute deviation (MAD)."""
    return extremes.find_account_outliers(read_ledger(spark, inputs))


ACCOUNT_ROBUST_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, median(abs(indicator_value)) OVER (PARTITION BY accounting_account_key) AS median_abs
    FROM budget_ledger WHERE indicator_value <> 0
),
spread AS (
    SELECT *, median(abs(abs(indicator_value) - median_abs)) OVER (PARTITION BY accounting_account_key) AS mad
    FROM centred
)
SELECT {sql.KEY}, indicator_value, median_abs, median_abs + 10 * 1.4826 * mad AS account_limit
FROM spread WHERE mad > 0 AND abs(indicator_value) > account_limit
"""


def decimal_slip_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find ledger amounts about 100 or 1,000 times their budget line's median for the year, and suggest corrections."""
    return extremes.find_decimal_errors(read_ledger(spark, inputs))


DECIMAL_SLIP_CANDIDATES_SQL = f"""
WITH compared AS (
    SELECT {sql.KEY}, indicator_value, median(abs(indicator_value)) OVER line_year AS usual_abs_value
    FROM budget_ledger WHERE indicator_value NOT IN (0, 1)
    WINDOW line_year AS (PARTITION BY {sql.LINE}, year(month_start_date)) QUALIFY count(*) OVER line_year >= 6
)
SELECT *, CASE WHEN abs(indicator_value) / usual_abs_value BETWEEN 50 AND 200 THEN 100
               WHEN abs(indicator_value) / usual_abs_value BETWEEN 500 AND 2000 THEN 1000 END AS factor,
       indicator_value / factor AS proposed_value
FROM compared WHERE factor IS NOT NULL
"""


def iterative_outlier_clipping(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply the outlier rule until convergence, write the removed rows to a table, and report each iteration."""
    clipping_result = clip_outliers(read_staged(spark, inputs))
    write_scratch_table(clipping_result.removed, "clipped_rows")
    return clipping_result.report


ITERATIVE_OUTLIER_CLIPPING_SQL = f"""
WITH RECURSIVE sizes AS MATERIALIZED (SELECT abs(indicator_value) AS size FROM {sql.VALID_ROWS}),
ceilings(round_no, ceiling) AS (
    SELECT 1, 'inf'::DOUBLE
    UNION ALL
    SELECT round_no + 1, bound FROM (
        SELECT round_no, avg(size) + 10 * stddev_samp(size) AS bound, max(size) AS largest
        FROM ceilings JOIN sizes ON size <= ceiling GROUP BY round_no
    ) WHERE largest > bound
),
figures AS (
    SELECT round_no, count(size) AS rows_in, avg(size) AS avg_abs_value,
           avg(size) + 10 * stddev_samp(size) AS outlier_limit
    FROM ceilings LEFT JOIN sizes ON size <= ceiling GROUP BY round_no
)
SELECT *, coalesce(rows_in - lead(rows_in) OVER (ORDER BY round_no), 0) AS rows_removed FROM figures
"""


def layer_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count all bronze rows by load, outcome in the ledger and presence in the reject archive."""
    return reconciliation.count_row_outcomes(read_staged(spark, inputs))


LAYER_RECONCILIATION_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT {sql.HAS_COMPLETE_KEY} THEN 'incomplete_key'
                   WHEN indicator_value IS NULL THEN 'no_amount'
                   WHEN NOT isfinite(indicator_value) THEN 'not_finite'
                   WHEN NOT coalesce(abs(indicator_value) <= {sql.SILVER_THRESHOLD}, false) THEN 'outlier' END AS dropped
    FROM {sql.rejection_reasons_sql(sql.STAGED, sql.outlier_threshold_sql(sql.STAGED))}
),
fates AS (
    SELECT _ingested_at, coalesce(dropped, if(row_number() OVER versions = 1, 'kept', 'superseded')) AS silver_fate,
           len(reasons) > 0 AS rejected
    FROM judged
    WINDOW versions AS (
        PARTITION BY {sql.KEY}, dropped ORDER BY _ingested_at DESC, _source_file DESC, indicator_value DESC
    )
)
SELECT *, count(*) AS nb_lignes FROM fates GROUP BY ALL
"""


def reject_reason_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count rejected rows by source file and rejection reason."""
    return reconciliation.count_reject_reasons(read_staged(spark, inputs))


REJECT_REASON_COUNTS_SQL = f"""
WITH judged AS (
    SELECT _source_file, reasons, count(*) OVER (PARTITION BY _source_file) AS file_rows
    FROM {sql.rejection_reasons_sql(sql.STAGED, sql.outlier_threshold_sql(sql.STAGED))}
)
SELECT _source_file, reason, count(*) AS nb_lignes, count(*) FILTER (len(reasons) = 1) AS sole_reason_rows,
       count(*) / any_value(file_rows) AS file_share
FROM (SELECT *, unnest(reasons) AS reason FROM judged) GROUP BY _source_file, reason
"""


def stale_silver_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find keys whose amount is stale because their latest delivery was dropped."""
    return reconciliation.find_stale_rows(read_staged(spark, inputs))


STALE_SILVER_ROWS_SQL = f"""
WITH latest AS (
    SELECT {sql.KEY}, _ingested_at AS newest_load,
           if(bool_or(isfinite(indicator_value)), 'outlier', 'no_amount') AS cause
    FROM (FROM {sql.COMPLETE_KEY_ROWS} QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY {sql.KEY})) GROUP BY ALL
)
SELECT {sql.KEY}, indicator_value AS kept_value, _ingested_at AS kept_load, newest_load, cause
FROM {sql.SILVER} JOIN latest USING ({sql.KEY}) WHERE newest_load > _ingested_at
"""


def outlier_exclusion_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the monthly company totals affected by outlier exclusion."""
    return reconciliation.compute_exclusion_impact(read_staged(spark, inputs))


OUTLIER_EXCLUSION_IMPACT_SQL = f"""
SELECT month_start_date, company_key,
       count(*) FILTER (unlimited.indicator_value IS DISTINCT FROM limited.indicator_value) AS changed_keys,
       count(*) - count(limited.indicator_value) AS lost_keys, fsum(unlimited.indicator_value) AS total_with_outliers,
       coalesce(fsum(limited.indicator_value), 0) AS total_without_outliers
FROM {sql.latest_per_key_sql(sql.VALID_ROWS)} unlimited LEFT JOIN {sql.SILVER} limited USING ({sql.KEY})
GROUP BY ALL HAVING changed_keys > 0
"""


def incremental_refresh_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find keys whose results differ between a full refresh and per-load incremental merges."""
    return reconciliation.find_refresh_drift(read_staged(spark, inputs))


INCREMENTAL_REFRESH_DRIFT_SQL = f"""
SELECT {sql.KEY}, rebuilt.indicator_value AS full_value, merged.indicator_value AS incremental_value,
       CASE WHEN incremental_value IS NULL THEN 'only_full' WHEN full_value IS NULL THEN 'only_incremental'
            ELSE 'different' END AS drift
FROM {sql.SILVER} rebuilt
FULL JOIN {sql.latest_per_key_sql(sql.replay_loads_sql("TIMESTAMPTZ '1970-01-01 00:00:00+00'"))} merged USING ({sql.KEY})
WHERE full_value IS DISTINCT FROM incremental_value
"""
