"""Upload timing: match each upload to its next load, and group uploads into sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    isnotnull,
    lag,
    lit,
    unix_micros,
    when,
)

from ledgermill.functions.dates import time_bucket
from ledgermill.operators.joins import LookupTable
from ledgermill.schema import SOURCE_FILE, INGESTED_AT

SESSION_GAP = timedelta(minutes=30)
_HOUR = timedelta(hours=1)


def with_next_load(notifications: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``next_load``: the first load of ``destination`` at or after ``publish_time``, or null if none.

    This is an as-of join. Each notification joins to one row, holding its file's loads in the same hour and the
    first load after that hour. A frequently uploaded file therefore causes no join explosion or oversized row.
    """
    join_key = ["destination", "_hour"]
    bucketed = notifications.withColumn("_hour", time_bucket("publish_time", _HOUR))
    loads = deliveries.select(
        col(SOURCE_FILE).alias("destination"),
        time_bucket(INGESTED_AT, _HOUR).alias("_hour"),
        INGESTED_AT,
    )
    events = loads.unionByName(bucketed.select(*join_key), allowMissingColumns=True)
    hourly_loads = events.groupBy(*join_key).agg(
        collect_set(INGESTED_AT).alias("_loads")
    )
    later_hours = (
        Window.partitionBy("destination")
        .orderBy(desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_loads = hourly_loads.withColumn(
        "_loads", array_append("_loads", F.min(array_min("_loads")).over(later_hours))
    )
    joined = LookupTable(
        hourly_loads.filter(isnotnull(array_min("_loads"))), join_key
    ).join_to(bucketed, "left")
    next_load = array_min(
        F.filter("_loads", lambda load_time: load_time >= col("publish_time"))
    )
    return joined.select(*notifications.columns, next_load.alias("next_load"))


def upload_sessions(uploads: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each bucket's uploads into sessions, split where consecutive messages are more than ``gap`` apart.

    One bucket receives most uploads, so this avoids sorting its messages in a single task. Messages are
    binned into time slots of length ``gap``. A slot cannot contain two sessions, so only the slots are sorted.
    """
    gap_micros = gap // timedelta(microseconds=1)
    slotted = uploads.withColumn("slot", time_bucket("publish_time", gap))
    slots = slotted.groupBy("bucket_name", "slot").agg(
        F.min("publish_time").alias("opens"), F.max("publish_time").alias("closes")
    )
    slot_window = Window.partitionBy("bucket_name").orderBy("slot")
    idle_micros = unix_micros("opens") - unix_micros(lag("closes").over(slot_window))
    starts = slots.withColumn(
        "start", when(coalesce(idle_micros > gap_micros, lit(True)), col("opens"))
    )
    slot_sessions = starts.select(
        "bucket_name", "slot", F.max("start").over(slot_window).alias("first_published")
    )
    return (
        LookupTable(slot_sessions, ["bucket_name", "slot"])
        .join_to(slotted)
        .groupBy("bucket_name", "first_published")
        .agg(
            F.max("publish_time").alias("last_published"),
            count("*").alias("nb_messages"),
            count_distinct("object_name").alias("nb_files"),
        )
    )
