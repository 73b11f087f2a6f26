"""Queries on budget revision history and changes pending merge."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.analysis import revisions
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import read_ledger, read_staged, write_scratch_table
from ledgermill.sources.inputs import Inputs

_AMOUNTS = f"(SELECT *, year(month_start_date)::INT AS budget_year FROM {sql.deduplicate_per_load_sql(sql.INLIERS)})"


def budget_revision_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write and return every version of each ledger key's amount with its validity period (SCD Type 2)."""
    return write_scratch_table(
        revisions.build_revision_history(read_staged(spark, inputs)), "revision_history"
    )


BUDGET_REVISION_HISTORY_SQL = f"""
WITH changes AS (
    FROM {_AMOUNTS}
    QUALIFY indicator_value IS DISTINCT FROM lag(indicator_value) OVER (PARTITION BY {sql.KEY} ORDER BY _ingested_at)
)
SELECT {sql.KEY}, (row_number() OVER loads)::INT AS version_no, indicator_value, _ingested_at AS valid_from,
       lead(_ingested_at) OVER loads AS valid_to, _source_file
FROM changes WINDOW loads AS (PARTITION BY {sql.KEY} ORDER BY _ingested_at)
"""


def load_to_load_bridge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down each company's annual budget change between loads by added, dropped and revised keys."""
    return revisions.build_load_bridge(read_staged(spark, inputs))


LOAD_TO_LOAD_BRIDGE_SQL = f"""
WITH amounts AS {_AMOUNTS},
steps AS (
    SELECT *, lag(this_load) OVER (PARTITION BY company_key, budget_year ORDER BY this_load) AS previous_load
    FROM (SELECT DISTINCT company_key, budget_year, _ingested_at AS this_load FROM amounts)
    QUALIFY previous_load IS NOT NULL
),
compared AS (
    SELECT {sql.KEY}, budget_year, this_load, previous_load,
           max(indicator_value) FILTER (_ingested_at = previous_load) AS was,
           max(indicator_value) FILTER (_ingested_at = this_load) AS became
    FROM steps JOIN amounts USING (company_key, budget_year)
    WHERE _ingested_at IN (previous_load, this_load) GROUP BY ALL
)
SELECT company_key, budget_year, this_load AS _ingested_at, previous_load,
       count(*) FILTER (was IS NULL) AS added_keys, count(*) FILTER (became IS NULL) AS dropped_keys,
       count(*) FILTER (was <> became) AS revised_keys, fsum(was) AS previous_total,
       coalesce(fsum(became) FILTER (was IS NULL), 0) AS added_amount,
       coalesce(fsum(was) FILTER (became IS NULL), 0) AS dropped_amount,
       coalesce(fsum(became - was), 0) AS revised_amount, fsum(became) AS new_total
FROM compared GROUP BY ALL
"""


def budget_as_of_each_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute a point-in-time snapshot of each company's annual budget after every load."""
    return revisions.compute_budget_as_of_loads(read_staged(spark, inputs))


BUDGET_AS_OF_EACH_LOAD_SQL = f"""
WITH known AS (
    SELECT as_of, {sql.KEY}, budget_year, arg_max(indicator_value, _ingested_at) AS amount
    FROM {_AMOUNTS} JOIN (SELECT DISTINCT _ingested_at AS as_of FROM budget_bronze) ON _ingested_at <= as_of
    GROUP BY ALL
)
SELECT as_of, company_key, budget_year, count(*) AS nb_keys, fsum(amount) AS total_value FROM known GROUP BY ALL
"""


def merge_change_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the next merge, with old and new amounts."""
    return revisions.preview_merge_changes(
        read_staged(spark, inputs), read_ledger(spark, inputs)
    )


MERGE_CHANGE_FEED_SQL = f"""
SELECT {sql.KEY},
       CASE WHEN standing.indicator_value IS NULL THEN 'insert'
            WHEN standing.indicator_value <> incoming.indicator_value THEN 'update' ELSE 'unchanged' END AS change_type,
       standing.indicator_value AS old_value, incoming.indicator_value AS new_value,
       incoming._ingested_at, incoming._source_file
FROM {sql.NEXT_MERGE} incoming LEFT JOIN budget_ledger standing USING ({sql.KEY})
"""


def unmerged_load_backlog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the staged rows ingested after the ledger's watermark, by month."""
    return revisions.compute_merge_backlog(
        read_staged(spark, inputs), read_ledger(spark, inputs)
    )


UNMERGED_LOAD_BACKLOG_SQL = f"""
WITH waiting AS (
    SELECT month_start_date, count(*) AS waiting_rows, count(DISTINCT ({sql.LINE})) AS waiting_keys,
           count(DISTINCT ({sql.LINE})) FILTER (standing.indicator_value IS NULL) AS new_keys,
           min(staged._ingested_at) AS oldest_load
    FROM {sql.COMPLETE_KEY_ROWS} staged LEFT JOIN budget_ledger standing USING ({sql.KEY})
    WHERE staged._ingested_at > {sql.LEDGER_WATERMARK} GROUP BY month_start_date
)
SELECT waiting.*, count(company_key) AS ledger_rows
FROM waiting LEFT JOIN budget_ledger USING (month_start_date) GROUP BY ALL
"""


def withdrawn_budget_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ledger rows whose keys are missing from the latest export."""
    return revisions.find_withdrawn_keys(
        read_staged(spark, inputs), read_ledger(spark, inputs)
    )


WITHDRAWN_BUDGET_KEYS_SQL = f"""
WITH delivered AS (SELECT {sql.KEY}, year(month_start_date) AS year, _ingested_at AS newest_load FROM {sql.COMPLETE_KEY_ROWS}),
newest AS (SELECT profit_center_key, year, max(newest_load) AS newest_load FROM delivered GROUP BY ALL)
SELECT {sql.KEY}, indicator_value, _ingested_at, newest_load
FROM (SELECT *, year(month_start_date) AS year FROM budget_ledger)
JOIN newest USING (profit_center_key, year)
ANTI JOIN delivered USING ({sql.KEY}, newest_load)
WHERE newest_load > _ingested_at
"""
