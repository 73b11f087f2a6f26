"""Streaming queries over storage notifications: the move queue, arrival counts and upload sessions.

Messages can be redelivered and can arrive days late. Late messages must not be dropped, so the
deduplication state is retained indefinitely.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    window,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.dates import (
    from_micros,
    shift_timestamp,
    time_bucket,
    utc_month,
    utc_months_between,
)
from ledgermill.functions.object_names import pending_path
from ledgermill.operators.arrivals import SESSION_GAP, upload_sessions
from ledgermill.operators.joins import LookupTable
from ledgermill.operators.routing import (
    OBJECT_KEY,
    INVALID_MESSAGE_DECISIONS,
    parse_notifications,
)
from ledgermill.sources.scratch import held
from ledgermill.sources.tables import AppendTable, PartitionedTable
from ledgermill.streaming.runner import StreamRun

_MESSAGE_KEY = ("publish_time", "message_id")
_SESSION_KEY = ("first_published", "bucket_name")
_MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, bucket_name string, object_name string, decision string"
_QUEUE_SCHEMA = (
    "bucket_name string, object_name string, destination string, first_published timestamp, nb_messages bigint, "
    "shard int"
)
_HOURLY_SCHEMA = "hour_start timestamp, outcome string, nb_messages bigint, nb_deliveries bigint, year int"
_SESSION_SCHEMA = (
    "bucket_name string, first_published timestamp, last_published timestamp, nb_messages bigint, nb_files bigint, "
    "month date"
)


def message_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the append-only log of parsed, deduplicated messages."""
    return AppendTable(spark, path, _MESSAGE_SCHEMA)


def upload_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the log of export notifications, partitioned by month and sorted by publish time."""
    return PartitionedTable(
        spark, path, f"{_MESSAGE_SCHEMA}, month date", "month", _MESSAGE_KEY
    )


def queue_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the queue of pending moves, hash-sharded so that a small batch scans only a few partitions."""
    return PartitionedTable(spark, path, _QUEUE_SCHEMA, "shard", OBJECT_KEY)


def hourly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of counts per hour and outcome. Each yearly partition has at most 35,136 rows."""
    return PartitionedTable(
        spark, path, _HOURLY_SCHEMA, "year", ("hour_start", "outcome")
    )


def session_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of upload sessions, partitioned by start month."""
    return PartitionedTable(spark, path, _SESSION_SCHEMA, "month", _SESSION_KEY)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.dropDuplicates(["message_id", "publish_time"])


def queue_moves(
    notifications: DataFrame,
    listing: DataFrame,
    queue: PartitionedTable,
    unrouted: AppendTable,
    run: StreamRun,
    *,
    shards: int = 16,
) -> StreamingQuery:
    """Queue one move per listed export, regardless of repeat notifications, and log all other messages.

    A message for an export missing from the listing is logged as ``source_missing``. New moves are written
    to new files; an existing file is rewritten only when one of its moves gets another notification. The
    shard count is fixed on the stream's first start.
    """
    shard = pmod(
        F.hash(*OBJECT_KEY), lit(run.pinned(queue.spark, "shards", lambda: shards))
    )
    is_accepted = col("decision") == "accepted"

    def write_batch(messages: DataFrame, batch_id: str) -> None:
        exports = messages.filter(is_accepted).groupBy(*OBJECT_KEY)
        exports = exports.agg(
            F.min("publish_time").alias("first_published"),
            count("*").alias("nb_messages"),
        )
        listed_exports = LookupTable(
            exports.join(listing, OBJECT_KEY, "left_semi"), OBJECT_KEY
        )
        decision = when(is_accepted, "source_missing").otherwise(col("decision"))
        unrouted_df = listed_exports.join_to(messages, "left_anti").withColumn(
            "decision", decision
        )
        unrouted.append(unrouted_df.select(*messages.columns), batch_id)

        moves_df = listed_exports.table.withColumns(
            {"destination": pending_path("object_name"), "shard": shard}
        )
        totals_df = (
            queue.matching(moves_df, OBJECT_KEY)
            .unionByName(moves_df)
            .groupBy(*OBJECT_KEY, "destination", "shard")
            .agg(
                F.min("first_published").alias("first_published"),
                F.sum("nb_messages").alias("nb_messages"),
            )
        )
        queue.upsert(totals_df, OBJECT_KEY, batch_id)

    return run.start(
        _deduplicate_deliveries(parse_notifications(notifications)),
        write_batch,
        stateful=True,
    )


def count_hourly_arrivals(
    notifications: DataFrame, counts: PartitionedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain message and delivery counts per UTC hour and outcome.

    Distinct messages are counted by summing first deliveries, which avoids storing a set of IDs per window.
    """
    deliveries = parse_notifications(notifications)
    tagged_df = deliveries.withColumn("is_message", lit(False)).unionByName(
        _deduplicate_deliveries(deliveries).withColumn("is_message", lit(True))
    )
    outcome = when(
        col("decision").isin(*INVALID_MESSAGE_DECISIONS), "unusable"
    ).otherwise(col("decision"))
    windowed_df = tagged_df.groupBy(
        window("publish_time", "1 hour"), outcome.alias("outcome")
    ).agg(
        count_if("is_message").alias("nb_messages"),
        count_if(~col("is_message")).alias("nb_deliveries"),
    )
    hourly_df = windowed_df.withColumns(
        {"hour_start": col("window.start"), "year": year(utc_month("window.start"))}
    )
    return run.start(
        hourly_df.drop("window"),
        lambda updates_df, batch_id: counts.upsert(
            updates_df, ("hour_start", "outcome"), batch_id
        ),
        stateful=True,
    )


def track_upload_sessions(
    notifications: DataFrame,
    uploads: PartitionedTable,
    sessions: PartitionedTable,
    run: StreamRun,
    *,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each bucket's export upload sessions, including the one that is still open.

    Spark's session window processes a whole bucket in one task and emits a session only once it is
    final. Instead, each message reopens the stored sessions in its bucket that overlap its own or an adjacent
    time slot. These are recomputed from the upload log, so a late message can also merge two sessions.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Write the upload log last so that a replayed batch does not read back its own rows.
        if not sessions.has_write(batch_id):
            with held(
                _find_reopened_sessions(sessions.read(), batch_df, gap)
            ) as reopened_df:
                recomputed_df = upload_sessions(
                    _get_session_uploads(reopened_df, uploads, gap)
                    .select(*batch_df.columns)
                    .union(batch_df),
                    gap,
                )
                # If a session now starts earlier, its old key has null metrics after the join and is deleted.
                updates_df = recomputed_df.join(
                    reopened_df.select(*_SESSION_KEY), list(_SESSION_KEY), "full"
                )
                updates_df = updates_df.withColumn(
                    "month", utc_month("first_published")
                )
                sessions.upsert(
                    updates_df, _SESSION_KEY, batch_id, keep=isnotnull("nb_messages")
                )
        uploads.upsert(
            batch_df.withColumn("month", utc_month("publish_time")),
            _MESSAGE_KEY,
            batch_id,
        )

    return run.start(
        _deduplicate_deliveries(
            parse_notifications(notifications).filter("decision = 'accepted'")
        ),
        write_batch,
        stateful=True,
    )


def _find_reopened_sessions(
    sessions: DataFrame, batch_df: DataFrame, gap: timedelta
) -> DataFrame:
    spans = _get_monthly_spans(
        batch_df,
        shift_timestamp("publish_time", -gap),
        shift_timestamp("publish_time", gap),
    )
    candidates_df = _with_time_slots(
        sessions.filter(_overlaps_any_span(spans, "first_published", "last_published")),
        gap,
        margin=1,
    )
    batch_slots = batch_df.select(
        "bucket_name", time_bucket("publish_time", gap).alias("slot")
    ).distinct()
    return (
        candidates_df.join(batch_slots, ["bucket_name", "slot"], "left_semi")
        .drop("slot")
        .distinct()
    )


def _get_session_uploads(
    sessions: DataFrame, uploads: PartitionedTable, gap: timedelta
) -> DataFrame:
    """Return the logged messages for these sessions. Each (bucket, time slot) belongs to at most one session."""
    start = col("first_published")
    end = col("last_published")
    months = uploads.partitions_of(
        sessions.select(explode(utc_months_between(start, end)).alias("month"))
    )
    is_in_range = _overlaps_any_span(
        _get_monthly_spans(sessions, start, end), "publish_time", "publish_time"
    )
    stored_uploads = (
        uploads.read_partitions(months)
        .filter(is_in_range)
        .withColumn("slot", time_bucket("publish_time", gap))
    )
    session_slots = _with_time_slots(sessions, gap, margin=0).select(
        "bucket_name", "slot"
    )
    return LookupTable(session_slots, session_slots.columns).join_to(
        stored_uploads, "left_semi"
    )


def _with_time_slots(sessions: DataFrame, gap: timedelta, margin: int) -> DataFrame:
    slots = sequence(
        time_bucket("first_published", gap) - margin,
        time_bucket("last_published", gap) + margin,
    )
    return sessions.withColumn("slot", explode(slots))


def _get_monthly_spans(df: DataFrame, start: Column, end: Column) -> list[tuple]:
    """Return one (earliest start, latest end) span per start month."""
    spans_df = df.groupBy(utc_month(start)).agg(
        unix_micros(F.min(start)), unix_micros(F.max(end))
    )
    return [
        (from_micros(start_micros), from_micros(end_micros))
        for _, start_micros, end_micros in spans_df.collect()
    ]


def _overlaps_any_span(spans: list[tuple], start_col: str, end_col: str) -> Column:
    """Build a predicate for rows whose time range overlaps any span. Literal bounds allow Parquet predicate pushdown."""
    return reduce(
        or_,
        [(col(end_col) >= start) & (col(start_col) <= end) for start, end in spans],
        lit(False),
    )
