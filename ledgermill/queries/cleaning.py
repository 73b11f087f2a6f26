"""Queries that build the silver ledger and its reject archive from bronze."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgermill.functions.amounts import total
from ledgermill.plans import rejects, silver
from ledgermill.plans.cleanup import drop_duplicate_deliveries
from ledgermill.plans.layers import bronze_table, reject_table, silver_table
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import (
    read_bronze,
    copy_ledger,
    read_ledger,
    read_staged,
    make_scratch_table_path,
)
from ledgermill.rules import Rules
from ledgermill.schema import (
    AMOUNT,
    COMPANY,
    EXPORT_SCHEMA,
    LEDGER_COLUMNS,
    INGESTED_AT,
    MONTH,
)
from ledgermill.sources.inputs import Inputs


def staging_view(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all bronze rows with business column names and register the temporary view ``staged_budget``."""
    staged = read_staged(spark, inputs)
    staged.createOrReplaceTempView("staged_budget")
    return staged


STAGING_VIEW_SQL = f"SELECT * FROM {sql.STAGED}"


def silver_full_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild the ledger from all of bronze: drop incomplete keys and outliers, then keep the latest row per key."""
    table = silver_table(spark, make_scratch_table_path(spark, "silver"))
    silver.rebuild(read_staged(spark, inputs), table)
    return table.read().select(*LEDGER_COLUMNS)


SILVER_FULL_REFRESH_SQL = f"SELECT * FROM {sql.SILVER}"


def silver_incremental_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ledger after merging all loads past its high-water mark as a single batch."""
    table = copy_ledger(spark, inputs)
    silver.merge_new_loads(read_staged(spark, inputs), table)
    return table.read().select(*LEDGER_COLUMNS)


SILVER_INCREMENTAL_MERGE_SQL = f"SELECT * FROM {sql.MERGED}"


def silver_history_limit_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge new loads into the ledger using the full-history outlier threshold, which also protects small batches."""
    table = copy_ledger(spark, inputs)
    silver.merge_new_loads(
        read_staged(spark, inputs), table, Rules(limit_scope="history")
    )
    return table.read().select(*LEDGER_COLUMNS)


SILVER_HISTORY_LIMIT_MERGE_SQL = f"""
SELECT * FROM {sql.upsert_sql(sql.latest_per_key_sql(f"(FROM {sql.INLIERS} WHERE _ingested_at > {sql.LEDGER_WATERMARK})"))}
"""


def silver_load_replay(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ledger after replaying missed loads, each with its own outlier threshold."""
    table = copy_ledger(spark, inputs)
    silver.replay_loads(read_staged(spark, inputs), table)
    return table.read().select(*LEDGER_COLUMNS)


SILVER_LOAD_REPLAY_SQL = f"SELECT * FROM {sql.upsert_sql(sql.latest_per_key_sql(sql.replay_loads_sql(sql.LEDGER_WATERMARK)))}"


def silver_month_backfill(
    spark: SparkSession,
    inputs: Inputs,
    first: date = date(2026, 1, 1),
    last: date = date(2026, 6, 1),
) -> DataFrame:
    """Return the ledger after backfilling months ``first`` through ``last`` from bronze."""
    table = copy_ledger(spark, inputs)
    silver.backfill_months(read_staged(spark, inputs), table, first, last)
    return table.read().select(*LEDGER_COLUMNS)


SILVER_MONTH_BACKFILL_SQL = f"""
SELECT * FROM {sql.SILVER} WHERE month_start_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
UNION ALL
SELECT * FROM {sql.LEDGER} WHERE month_start_date NOT BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
"""


def ledger_relayout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rewrite the ledger as a clustered table partitioned by month, and return monthly control totals."""
    table = silver_table(spark, make_scratch_table_path(spark, "silver"))
    silver.rewrite_layout(read_ledger(spark, inputs), table)
    company_totals = (
        table.read()
        .groupBy(MONTH, COMPANY)
        .agg(count("*").alias("rows"), total(F.abs(AMOUNT)).alias("size"))
    )
    return company_totals.groupBy(MONTH).agg(
        F.sum("rows").alias("nb_lignes"),
        count("*").alias("nb_companies"),
        F.min(COMPANY).alias("first_company"),
        F.max(COMPANY).alias("last_company"),
        total("size").alias("total_absolute_value"),
    )


LEDGER_RELAYOUT_SQL = """
SELECT month_start_date, count(*) AS nb_lignes, count(DISTINCT company_key) AS nb_companies,
       min(company_key) AS first_company, max(company_key) AS last_company,
       fsum(abs(indicator_value)) AS total_absolute_value
FROM budget_ledger GROUP BY ALL
"""


def rejects_full_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild the reject archive from all of bronze and return each row with its rejection reasons."""
    archive = reject_table(spark, make_scratch_table_path(spark, "rejects"))
    rejects.rebuild_archive(read_staged(spark, inputs), archive)
    return archive.read().drop("_rejected_at")


REJECTS_FULL_REFRESH_SQL = f"SELECT * FROM {sql.REJECTS}"

_EARLIER_RUNS = (datetime(2026, 4, 1, tzinfo=UTC), datetime(2026, 7, 1, tzinfo=UTC))


def rejects_incremental_append(
    spark: SparkSession,
    inputs: Inputs,
    earlier_runs: tuple[datetime, ...] = _EARLIER_RUNS,
) -> DataFrame:
    """Build a new reject archive with one incremental run as of each ``earlier_runs`` timestamp and one as of now."""
    staged = read_staged(spark, inputs)
    archive = reject_table(spark, make_scratch_table_path(spark, "rejects"))
    for run_time in earlier_runs:
        rejects.append_new_rejects(
            staged.filter(col(INGESTED_AT) < lit(run_time)), archive
        )
    rejects.append_new_rejects(staged, archive)
    return archive.read().drop("_rejected_at")


REJECTS_INCREMENTAL_APPEND_SQL = f"""
WITH staged AS {sql.STAGED},
first_run AS (FROM staged WHERE _ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
after_first AS {sql.rejected_rows_sql("first_run")},
second_run AS (
    FROM staged WHERE _ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
                  AND coalesce(_ingested_at > (SELECT max(_ingested_at) FROM after_first), true)
),
after_second AS (FROM after_first UNION ALL FROM {sql.rejected_rows_sql("second_run")}),
third_run AS (FROM staged WHERE coalesce(_ingested_at > (SELECT max(_ingested_at) FROM after_second), true))
SELECT * FROM after_second UNION ALL SELECT * FROM {sql.rejected_rows_sql("third_run")}
"""


def bronze_reingest_cleanup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write a copy of bronze without files that were re-ingested unchanged, and return one row per delivery."""
    return drop_duplicate_deliveries(
        read_bronze(spark, inputs),
        bronze_table(spark, make_scratch_table_path(spark, "bronze")),
    )


BRONZE_REINGEST_CLEANUP_SQL = f"""
WITH deliveries AS (
    SELECT _source_file, _ingested_at, count(*) AS nb_lignes,
           list_sort(list(struct_pack({", ".join(EXPORT_SCHEMA.fieldNames())}))) AS content
    FROM budget_bronze GROUP BY ALL
),
compared AS (
    SELECT _source_file, _ingested_at, nb_lignes, lag(_ingested_at) OVER loads AS previous_load,
           content IS NOT DISTINCT FROM lag(content) OVER loads AS is_repeat
    FROM deliveries WINDOW loads AS (PARTITION BY _source_file ORDER BY _ingested_at)
)
SELECT *, if(is_repeat, 0, nb_lignes) AS rows_kept FROM compared
"""
