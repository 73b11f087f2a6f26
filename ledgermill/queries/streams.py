"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.layers import reject_table, silver_table, summary_table
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import copy_ledger, make_scratch_table_path
from ledgermill.schema import LEDGER_COLUMNS
from ledgermill.sources.inputs import (
    BRONZE,
    LEDGER,
    LISTING,
    NOTIFICATIONS,
    Inputs,
    input_path,
    read_input,
    stream_input,
)
from ledgermill.sources.scratch import make_scratch_path
from ledgermill.streaming import ledger, loads, overdue, uploads
from ledgermill.streaming.runner import StreamRun

_STANDING_LIMIT = sql.outlier_threshold_sql("budget_ledger")
_STREAMED_LEDGER = sql.latest_per_key_sql(f"""(
        FROM {sql.LEDGER} UNION ALL
        FROM {sql.VALID_ROWS} WHERE abs(indicator_value) <= coalesce({_STANDING_LIMIT}, 'inf'::DOUBLE)
    )""")


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(make_scratch_path(spark, "stream"))


def _read_staged_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return stage_bronze(stream_input(spark, inputs, BRONZE))


def stream_silver_upsert(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ledger after upserting streamed bronze rows, using the initial ledger's outlier threshold."""
    silver = copy_ledger(spark, inputs)
    run = _create_stream_run(spark)
    threshold = ledger.get_fixed_threshold(silver, run)
    ledger.upsert_accepted_rows(
        _read_staged_stream(spark, inputs), silver, threshold, run
    ).awaitTermination()
    return silver.read().select(*LEDGER_COLUMNS)


STREAM_SILVER_UPSERT_SQL = f"SELECT * FROM {_STREAMED_LEDGER}"


def stream_reject_archive(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Archive and return the bronze rows that the streaming upsert rejects."""
    archive = reject_table(spark, make_scratch_table_path(spark, "rejects"))
    run = _create_stream_run(spark)
    threshold = ledger.get_fixed_threshold(
        silver_table(spark, input_path(inputs, LEDGER)), run
    )
    ledger.archive_rejected_rows(
        _read_staged_stream(spark, inputs), archive, threshold, run
    ).awaitTermination()
    return archive.read().drop("_rejected_at")


STREAM_REJECT_ARCHIVE_SQL = f"SELECT * FROM {sql.rejected_rows_sql(sql.STAGED, _STANDING_LIMIT, reject_missing_amount=True)}"


def stream_gold_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the budget summary, refreshed as streamed bronze rows are upserted into the ledger."""
    silver = copy_ledger(spark, inputs)
    summary = summary_table(
        spark, make_scratch_table_path(spark, "gold_budget_summary")
    )
    run = _create_stream_run(spark)
    threshold = ledger.get_fixed_threshold(silver, run)
    ledger.upsert_and_refresh_summary(
        _read_staged_stream(spark, inputs), silver, summary, threshold, run
    ).awaitTermination()
    return summary.read()


STREAM_GOLD_SUMMARY_SQL = f"SELECT * FROM {sql.summary_sql(_STREAMED_LEDGER)}"


def stream_batch_limit_upsert(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert with an outlier threshold per micro-batch and return ledger and rejected rows, tagged by ``layer``."""
    silver = copy_ledger(spark, inputs)
    archive = reject_table(spark, make_scratch_table_path(spark, "rejects"))
    ledger.clean_micro_batches(
        _read_staged_stream(spark, inputs), silver, archive, _create_stream_run(spark)
    ).awaitTermination()
    silver_df = silver.read().select(lit("silver").alias("layer"), *LEDGER_COLUMNS)
    rejected_df = archive.read().select(
        lit("rejects").alias("layer"), *LEDGER_COLUMNS, "rejection_reason"
    )
    return silver_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_load_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return row counts and data quality metrics per load and source file from the bronze stream."""
    metrics = loads.load_quality_table(
        spark, make_scratch_table_path(spark, "load_quality")
    )
    loads.monitor_load_quality(
        _read_staged_stream(spark, inputs), metrics, _create_stream_run(spark)
    ).awaitTermination()
    return metrics.read().drop(metrics.partition_by)


STREAM_LOAD_QUALITY_SQL = f"""
SELECT _ingested_at, _source_file, count(*) AS nb_lignes, count(*) FILTER (NOT {sql.HAS_COMPLETE_KEY}) AS incomplete_rows,
       count(*) - count(month_start_date) AS bad_month_rows,
       count(*) - count(*) FILTER (isfinite(indicator_value)) AS no_amount_rows,
       max(abs(indicator_value)) FILTER (isfinite(indicator_value)) AS max_abs_value
FROM {sql.STAGED} GROUP BY ALL
"""


def stream_revision_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return active alerts for ledger keys whose latest revision changed the amount by more than 20%."""
    last_two_loads = loads.last_two_loads_table(
        spark, make_scratch_table_path(spark, "last_two_loads")
    )
    alerts = loads.alert_table(spark, make_scratch_table_path(spark, "revision_alerts"))
    loads.monitor_revisions(
        _read_staged_stream(spark, inputs),
        last_two_loads,
        alerts,
        _create_stream_run(spark),
    ).awaitTermination()
    return alerts.read()


STREAM_REVISION_ALERTS_SQL = f"""
SELECT {sql.KEY}, lag(indicator_value) OVER loads AS old_value, lag(_ingested_at) OVER loads AS old_load,
       indicator_value AS new_value, _ingested_at AS new_load
FROM {sql.deduplicate_per_load_sql(sql.VALID_ROWS)}
WINDOW loads AS (PARTITION BY {sql.KEY} ORDER BY _ingested_at)
QUALIFY lead(_ingested_at) OVER loads IS NULL AND 5 * abs(new_value - old_value) > abs(old_value)
"""


def _run_routing_stream(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    """Run the routing stream to completion and return the move queue and the unrouted message log."""
    queue = uploads.queue_table(spark, make_scratch_table_path(spark, "move_queue"))
    unrouted = uploads.message_table(spark, make_scratch_table_path(spark, "unrouted"))
    notifications_df = stream_input(spark, inputs, NOTIFICATIONS)
    listing_df = read_input(spark, inputs, LISTING)
    uploads.queue_moves(
        notifications_df, listing_df, queue, unrouted, _create_stream_run(spark)
    ).awaitTermination()
    return queue.read().drop(queue.partition_by), unrouted.read()


def stream_route_notifications(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the move queue built from streamed notifications. Rejected messages go to a separate table."""
    return _run_routing_stream(spark, inputs)[0]


STREAM_ROUTE_NOTIFICATIONS_SQL = f"""
SELECT bucket_name, object_name, 'pending/' || object_name AS destination, min(publish_time) AS first_published,
       count(*) AS nb_messages
FROM {sql.MESSAGES} JOIN storage_objects USING (bucket_name, object_name) WHERE decision = 'accepted' GROUP BY ALL
"""


def stream_unrouted_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each unrouted message with its reason, including valid messages whose source object is missing."""
    return _run_routing_stream(spark, inputs)[1]


STREAM_UNROUTED_LOG_SQL = f"""
SELECT message_id, publish_time, bucket_name, object_name,
       if(decision = 'accepted', 'source_missing', decision) AS decision
FROM {sql.MESSAGES} AS message LEFT JOIN storage_objects USING (bucket_name, object_name)
WHERE message.decision <> 'accepted' OR size_bytes IS NULL
"""


def stream_hourly_arrivals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count streamed messages and deliveries per UTC hour and outcome."""
    counts = uploads.hourly_table(
        spark, make_scratch_table_path(spark, "hourly_arrivals")
    )
    notifications_df = stream_input(spark, inputs, NOTIFICATIONS)
    uploads.count_hourly_arrivals(
        notifications_df, counts, _create_stream_run(spark)
    ).awaitTermination()
    return counts.read().drop(counts.partition_by)


STREAM_HOURLY_ARRIVALS_SQL = f"""
SELECT to_timestamp(floor(epoch(publish_time) / 3600) * 3600) AS hour_start,
       if(object_name IS NULL, 'unusable', decision) AS outcome,
       count(DISTINCT message_id) AS nb_messages, count(*) AS nb_deliveries
FROM {sql.DELIVERIES} GROUP BY ALL
"""


def stream_upload_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sessionize uploads per bucket, starting a new session after a gap of more than 30 minutes."""
    upload_log = uploads.upload_table(spark, make_scratch_table_path(spark, "uploads"))
    sessions = uploads.session_table(
        spark, make_scratch_table_path(spark, "upload_sessions")
    )
    notifications_df = stream_input(spark, inputs, NOTIFICATIONS)
    uploads.track_upload_sessions(
        notifications_df, upload_log, sessions, _create_stream_run(spark)
    ).awaitTermination()
    return sessions.read().drop(sessions.partition_by)


STREAM_UPLOAD_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(publish_time) - epoch_us(lag(publish_time) OVER in_time) > 1800000000 AS opens
    FROM {sql.MESSAGES} WHERE decision = 'accepted' WINDOW in_time AS (PARTITION BY bucket_name ORDER BY publish_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bucket_name ORDER BY publish_time) AS session FROM marked
)
SELECT bucket_name, min(publish_time) AS first_published, max(publish_time) AS last_published,
       count(*) AS nb_messages, count(DISTINCT object_name) AS nb_files
FROM numbered GROUP BY bucket_name, session
"""


def stream_overdue_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match the notification and bronze streams to report whether each export was loaded within 24 hours."""
    deliveries = overdue.delivery_table(
        spark, make_scratch_table_path(spark, "deliveries")
    )
    statuses = overdue.status_table(
        spark, make_scratch_table_path(spark, "file_statuses")
    )
    notifications_df = stream_input(spark, inputs, NOTIFICATIONS)
    bronze_df = stream_input(spark, inputs, BRONZE)
    overdue.track_overdue_files(
        notifications_df, bronze_df, deliveries, statuses, _create_stream_run(spark)
    ).awaitTermination()
    return statuses.read().drop(statuses.partition_by)


STREAM_OVERDUE_FILES_SQL = f"""
WITH matched AS (
    SELECT message_id, 'pending/' || object_name AS destination, publish_time, min(_ingested_at) AS loaded_at
    FROM {sql.MESSAGES}
    LEFT JOIN (SELECT DISTINCT _source_file, _ingested_at FROM budget_bronze)
      ON _source_file = 'pending/' || object_name
     AND _ingested_at BETWEEN publish_time AND publish_time + INTERVAL 24 HOURS
    WHERE decision = 'accepted' GROUP BY ALL
)
SELECT *, CASE WHEN loaded_at IS NOT NULL THEN 'on_time'
               WHEN publish_time + INTERVAL 24 HOURS < (SELECT max(_ingested_at) FROM budget_bronze) THEN 'overdue'
               ELSE 'open' END AS status
FROM matched
"""
