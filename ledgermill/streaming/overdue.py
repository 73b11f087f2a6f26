"""Match streaming export notifications to their loads and flag exports that missed the daily run.

Deadlines are checked against a watermark (the latest load timestamp), not wall-clock time. A stream-stream
join could not retract an ``overdue`` status when a load's rows arrive late. Instead, both streams are
persisted, and each micro-batch updates the messages that it can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.dates import shift_timestamp, utc_month, utc_months_between
from ledgermill.functions.object_names import pending_path
from ledgermill.operators.arrivals import with_next_load
from ledgermill.operators.routing import parse_notifications
from ledgermill.operators.versions import high_water_mark
from ledgermill.schema import SOURCE_FILE, INGESTED_AT
from ledgermill.sources.scratch import held
from ledgermill.sources.tables import PartitionedTable
from ledgermill.streaming.runner import StreamRun

LOAD_DEADLINE = timedelta(hours=24)

_ANNOUNCEMENT = ("message_id", "destination", "publish_time")
_STATUS_SCHEMA = "message_id bigint, destination string, publish_time timestamp, loaded_at timestamp, status string, month date"


def delivery_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the log of loaded files and their ingestion times, partitioned by load month."""
    schema = f"{SOURCE_FILE} string, {INGESTED_AT} timestamp, month date"
    return PartitionedTable(
        spark, path, schema, "month", (INGESTED_AT, SOURCE_FILE), keeps_mark=True
    )


def status_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of load statuses for export notifications, partitioned by publish month."""
    return PartitionedTable(
        spark, path, _STATUS_SCHEMA, "month", ("publish_time", "message_id")
    )


def track_overdue_files(
    notifications: DataFrame,
    bronze: DataFrame,
    deliveries: PartitionedTable,
    statuses: PartitionedTable,
    run: StreamRun,
    *,
    deadline: timedelta = LOAD_DEADLINE,
) -> StreamingQuery:
    """Maintain the load status of each export notification: ``on_time``, ``overdue`` or ``open``."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with held(batch_df.distinct()) as events:
            messages = events.select(*_ANNOUNCEMENT).dropna()
            loads = events.select(SOURCE_FILE, INGESTED_AT).dropna()
            # Write the delivery log last so that a replayed batch still sees the previous watermark.
            if not statuses.has_write(batch_id):
                updates_df = _get_changed_statuses(
                    messages, loads, deliveries, statuses, deadline
                )
                statuses.upsert(updates_df, ("publish_time", "message_id"), batch_id)
            deliveries.upsert(
                loads.withColumn("month", utc_month(INGESTED_AT)),
                (INGESTED_AT, SOURCE_FILE),
                batch_id,
            )

    accepted_df = parse_notifications(notifications).filter("decision = 'accepted'")
    exports_df = accepted_df.withColumn(
        "destination", pending_path("object_name")
    ).select(*_ANNOUNCEMENT)
    return run.start(
        exports_df.unionByName(
            bronze.select(SOURCE_FILE, INGESTED_AT), allowMissingColumns=True
        ),
        write_batch,
    )


def _get_changed_statuses(
    messages: DataFrame,
    loads: DataFrame,
    deliveries: PartitionedTable,
    statuses: PartitionedTable,
    deadline: timedelta,
) -> DataFrame:
    """Compute statuses for messages that are new, may match a new load, or have just passed their deadline."""

    def get_month_partitions(
        df: DataFrame, start: Column | str, end: Column | str
    ) -> list[str]:
        return statuses.partitions_of(
            df.select(explode(utc_months_between(start, end)).alias("month"))
        )

    prev_watermark = deliveries.newest_load()
    watermark = max(
        filter(None, [prev_watermark, high_water_mark(loads)]), default=None
    )
    is_past_due = shift_timestamp("publish_time", deadline) < lit(watermark)
    # Partitions before this month contain no open messages.
    first_open_month = (
        (prev_watermark - deadline).date().replace(day=1).isoformat()
        if prev_watermark
        else ""
    )
    recent_months = [
        month
        for month in statuses.partitions()
        if month >= first_open_month and watermark != prev_watermark
    ]
    expired_df = statuses.read_partitions(recent_months).filter(
        (col("status") == "open") & is_past_due
    )
    matched_df = statuses.read_partitions(
        get_month_partitions(
            loads, shift_timestamp(INGESTED_AT, -deadline), INGESTED_AT
        )
    ).join(
        loads.select(col(SOURCE_FILE).alias("destination")), "destination", "left_semi"
    )
    affected_df = (
        messages.union(expired_df.select(*_ANNOUNCEMENT))
        .union(matched_df.select(*_ANNOUNCEMENT))
        .distinct()
    )
    stored_loads = deliveries.read_partitions(
        get_month_partitions(
            affected_df, "publish_time", shift_timestamp("publish_time", deadline)
        )
    )
    return _with_status(
        affected_df,
        stored_loads.select(SOURCE_FILE, INGESTED_AT).union(loads),
        deadline,
        is_past_due,
    )


def _with_status(
    messages: DataFrame, loads: DataFrame, deadline: timedelta, is_past_due: Column
) -> DataFrame:
    is_on_time = col("next_load") <= shift_timestamp("publish_time", deadline)
    return with_next_load(messages, loads).withColumns(
        {
            "loaded_at": when(is_on_time, col("next_load")),
            "status": when(is_on_time, "on_time")
            .when(is_past_due, "overdue")
            .otherwise("open"),
            "month": utc_month("publish_time"),
        }
    )
