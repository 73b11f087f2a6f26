"""Streaming queries that monitor bronze for per-file data quality and large revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermill.functions.amounts import is_finite
from ledgermill.functions.dates import utc_date
from ledgermill.operators.keys import key_window
from ledgermill.operators.silver import filter_valid_rows
from ledgermill.operators.staging import has_complete_key
from ledgermill.operators.versions import deduplicate_per_load
from ledgermill.schema import (
    AMOUNT,
    SOURCE_FILE,
    LEDGER_CLUSTERING,
    LEDGER_KEY,
    INGESTED_AT,
    MONTH,
    SILVER_SCHEMA,
)
from ledgermill.sources.scratch import held
from ledgermill.sources.tables import PartitionedTable
from ledgermill.streaming.runner import StreamRun

_LOAD_QUALITY_SCHEMA = (
    "_ingested_at timestamp, _source_file string, nb_lignes bigint, incomplete_rows bigint, "
    "bad_month_rows bigint, no_amount_rows bigint, max_abs_value double, load_date date"
)
_ALERT_COLUMNS = (
    "old_value double, old_load timestamp, new_value double, new_load timestamp"
)


def load_quality_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of data quality metrics per load and file, partitioned by load date."""
    return PartitionedTable(
        spark, path, _LOAD_QUALITY_SCHEMA, "load_date", (INGESTED_AT, SOURCE_FILE)
    )


def monitor_load_quality(
    staged_df: DataFrame, metrics_table: PartitionedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain total and invalid row counts. The streaming state holds one row per load and file."""
    has_amount = is_finite(AMOUNT)
    metrics_df = staged_df.groupBy(INGESTED_AT, SOURCE_FILE).agg(
        count("*").alias("nb_lignes"),
        count_if(~has_complete_key()).alias("incomplete_rows"),
        count_if(isnull(MONTH)).alias("bad_month_rows"),
        count_if(~has_amount).alias("no_amount_rows"),
        F.max(when(has_amount, F.abs(AMOUNT))).alias("max_abs_value"),
    )
    return run.start(
        metrics_df.withColumn("load_date", utc_date(INGESTED_AT)),
        lambda updates_df, batch_id: metrics_table.upsert(
            updates_df, (INGESTED_AT, SOURCE_FILE), batch_id
        ),
        stateful=True,
    )


def _keyed_table(spark: SparkSession, path: str, columns_ddl: str) -> PartitionedTable:
    schema = StructType(
        [SILVER_SCHEMA[name] for name in LEDGER_KEY]
        + StructType.fromDDL(columns_ddl).fields
    )
    return PartitionedTable(spark, path, schema, MONTH, LEDGER_CLUSTERING)


def last_two_loads_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table holding the amount, load time and source file of each ledger key's two latest loads."""
    return _keyed_table(
        spark, path, f"{_ALERT_COLUMNS}, old_file string, new_file string"
    )


def alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of ledger keys whose latest revision exceeds the alert threshold."""
    return _keyed_table(spark, path, _ALERT_COLUMNS)


def monitor_revisions(
    staged_df: DataFrame,
    state_table: PartitionedTable,
    alerts: PartitionedTable,
    run: StreamRun,
    threshold_divisor: int = 5,
) -> StreamingQuery:
    """Maintain alerts for keys whose latest relative change in amount exceeds ``1 / threshold_divisor``.

    Any change from zero triggers an alert, and a later load within the threshold clears it. A late row only
    matters if it belongs to one of its key's two latest loads, so ``state_table`` retains only those.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        existing_df = state_table.matching(batch_df, LEDGER_KEY).selectExpr(
            *LEDGER_KEY,
            f"stack(2, old_load, old_file, old_value, new_load, new_file, new_value) AS ({INGESTED_AT}, {SOURCE_FILE}, {AMOUNT})",
        )
        exceeds_threshold = expr(
            "abs(new_value - old_value)"
        ) * threshold_divisor > F.abs("old_value")
        # Write the alerts before updating the state, so that a replay still finds the loads they were derived from.
        with held(
            _get_last_two_loads(
                existing_df.filter(isnotnull(INGESTED_AT)).unionByName(batch_df)
            )
        ) as latest_df:
            alerts.upsert(latest_df, LEDGER_KEY, batch_id, keep=exceeds_threshold)
            state_table.upsert(latest_df, LEDGER_KEY, batch_id)

    return run.start(
        filter_valid_rows(staged_df).select(
            *LEDGER_KEY, INGESTED_AT, SOURCE_FILE, AMOUNT
        ),
        process_batch,
    )


def _get_last_two_loads(versions_df: DataFrame) -> DataFrame:
    load_window = key_window().orderBy(INGESTED_AT)
    columns_by_suffix = {"value": AMOUNT, "load": INGESTED_AT, "file": SOURCE_FILE}
    paired_df = deduplicate_per_load(versions_df).select(
        *LEDGER_KEY,
        *[
            lag(column).over(load_window).alias(f"old_{suffix}")
            for suffix, column in columns_by_suffix.items()
        ],
        *[
            col(column).alias(f"new_{suffix}")
            for suffix, column in columns_by_suffix.items()
        ],
        lead(INGESTED_AT).over(load_window).alias("later_load"),
    )
    return paired_df.filter("later_load IS NULL").drop("later_load")
