"""Checks on the content and storage location of export files, before and after ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    decode,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from ledgermill.functions.columns import pushdown_barrier, sum_where
from ledgermill.functions.dates import MONTH_COLUMNS
from ledgermill.functions.export_fields import (
    EXPORT_ENCODING,
    unquote_field,
    has_content,
    is_number,
    has_unclosed_quote,
    split_fields,
)
from ledgermill.functions.object_names import (
    PENDING,
    PROCESSED,
    PROCESSING,
    RAW_ZONE_BUCKET,
    is_export,
    is_placeholder,
    pending_path,
    strip_state_prefix,
    zone_state,
)
from ledgermill.operators.arrivals import with_next_load
from ledgermill.operators.fingerprints import multiset_fingerprint
from ledgermill.operators.joins import LookupTable
from ledgermill.operators.routing import (
    OBJECT_KEY,
    parse_unique_messages,
    parse_notifications,
)
from ledgermill.schema import EXPORT_SCHEMA, SOURCE_FILE, INGESTED_AT, MONTH
from ledgermill.sources.scratch import materialize


def find_malformed_lines(export_lines: DataFrame) -> DataFrame:
    """Return export lines that would be silently padded, truncated or loaded without an amount, with the ``problem``."""
    text = col("line_text")
    raw_fields = col("written")
    field_count = col("field_count")
    lines = export_lines.filter(is_export("file_name")).withColumn(
        "line_text", decode("line_bytes", EXPORT_ENCODING)
    )
    last_field = element_at(raw_fields, -1)
    problem = (
        when(has_unclosed_quote(last_field), "open_quote")
        .when(field_count < len(EXPORT_SCHEMA), "too_few_fields")
        .when(field_count > len(EXPORT_SCHEMA), "too_many_fields")
        .when(~is_number(unquote_field(last_field)), "bad_number")
    )
    parsed_lines = lines.filter(has_content(text)).withColumn(
        "written", split_fields(text)
    )
    with_field_count = parsed_lines.withColumn("field_count", size(raw_fields))
    findings = with_field_count.select(
        "file_name",
        "line_no",
        pushdown_barrier(problem.alias("problem")),
        field_count,
        text,
    )
    return findings.dropna(subset=["problem"])


def find_duplicate_files(export_lines: DataFrame) -> DataFrame:
    """Group files with the same lines in any order, and return each file with its group's lowest name and size.

    Blank lines are ignored, and empty files are not considered duplicates of each other.
    """
    content = when(
        has_content(decode("line_bytes", EXPORT_ENCODING)), col("line_bytes")
    )
    fingerprints = materialize(
        export_lines.select("file_name", content.alias("line"))
        .groupBy("file_name")
        .agg(multiset_fingerprint(["line"], among=isnotnull("line")).alias("content")),
        "fingerprints",
    )
    duplicate_groups = (
        fingerprints.filter("content.rows > 0")
        .groupBy("content")
        .agg(F.min("file_name").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        LookupTable(duplicate_groups, ["content"])
        .join_to(fingerprints, "left")
        .selectExpr(
            "file_name",
            "content.rows AS nb_lines",
            "coalesce(original, file_name) AS original_file",
            "coalesce(copies, 1) AS group_size",
        )
    )


def compute_month_coverage(staged: DataFrame) -> DataFrame:
    """Count each file's rows per calendar month and flag whether it covers exactly one full budget year."""
    month = F.month(MONTH)
    coverage = (
        staged.groupBy(SOURCE_FILE, MONTH)
        .count()
        .groupBy(SOURCE_FILE)
        .agg(
            *[
                sum_where(month == number, "count").alias(name)
                for number, name in MONTH_COLUMNS.items()
            ],
            sum_where(month.isNull(), "count").alias("bad_month_rows"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            count(MONTH).alias("months"),
        )
    )
    return coverage.withColumn(
        "full_year", expr("months = 12 AND year(first_month) = year(last_month)")
    ).drop("months")


def get_file_states(listing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each raw-zone file's state and load count, with an actionable ``finding``.

    ``stuck`` is still in processing; ``reloaded`` was loaded into bronze more than once; ``lost`` is in bronze
    but no longer listed; ``archived`` is processed; ``not_moved`` is loaded but still pending; ``unreachable``
    has a name that the daily ingestion never matches; ``waiting`` will be picked up by the next load.
    """
    listed = listing.filter(col("bucket_name") == RAW_ZONE_BUCKET).select(
        col("object_name").alias("path"), zone_state("object_name").alias("listed_in")
    )
    loaded = bronze.groupBy(col(SOURCE_FILE).alias("path"), INGESTED_AT).count()
    file_records = listed.unionByName(loaded, allowMissingColumns=True)
    state = coalesce(
        *[
            when(bool_or(col("listed_in") == name), name)
            for name in (PROCESSING, PENDING, PROCESSED)
        ],
        lit("absent"),
    )
    files = (
        file_records.filter(zone_state("path").isNotNull() & ~is_placeholder("path"))
        .groupBy(strip_state_prefix("path").alias("file_name"))
        .agg(
            state.alias("state"),
            count("listed_in").alias("copies"),
            count_distinct(INGESTED_AT).alias("nb_loads"),
            coalesce(F.sum("count"), lit(0)).alias("nb_lignes"),
        )
    )
    state = col("state")
    load_count = col("nb_loads")
    name = col("file_name")
    finding = (
        when(state == PROCESSING, "stuck")
        .when(load_count > 1, "reloaded")
        .when(state == "absent", "lost")
        .when(state == PROCESSED, "archived")
        .when(load_count == 1, "not_moved")
        .when(name.contains("/") | ~name.endswith(".csv"), "unreachable")
        .otherwise("waiting")
    )
    return files.withColumn("finding", finding)


def find_unrouted_uploads(listing: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return uploads still in a landing bucket, with their notification count and the likely ``cause``."""
    in_raw_zone = col("bucket_name") == RAW_ZONE_BUCKET
    raw_zone_files = (
        listing.filter(in_raw_zone & zone_state("object_name").isNotNull())
        .select(
            strip_state_prefix("object_name").alias("object_name"),
            lit(True).alias("arrived"),
        )
        .distinct()
    )
    message_counts = parse_unique_messages(notifications).groupBy(*OBJECT_KEY).count()
    uploads = listing.filter(~in_raw_zone & ~is_placeholder("object_name"))
    cause = (
        when(~is_export("object_name"), "wrong_extension")
        .when(col("arrived"), "half_moved")
        .when(isnull("count"), "unannounced")
        .otherwise("awaiting_routing")
    )
    return (
        uploads.join(raw_zone_files, "object_name", "left")
        .join(message_counts, OBJECT_KEY, "left")
        .select(
            *listing.columns,
            coalesce("count", lit(0)).alias("nb_messages"),
            cause.alias("cause"),
        )
    )


def compute_load_delays(bronze: DataFrame, notifications: DataFrame) -> DataFrame:
    """For each file and load, return the latest notification as of that load and the delay in seconds.

    Each notification is matched to the first load that followed it. A load with no notification of
    its own is forward-filled from the file's previous load.
    """
    file_loads = materialize(
        bronze.groupBy(SOURCE_FILE, INGESTED_AT).agg(count("*").alias("nb_lignes")),
        "deliveries",
    )
    parsed_messages = parse_notifications(notifications).dropna(subset=["object_name"])
    file_messages = parsed_messages.select(
        "message_id", "publish_time", pending_path("object_name").alias("destination")
    )
    latest_messages = (
        with_next_load(file_messages, file_loads)
        .dropna(subset=["next_load"])
        .groupBy(
            col("destination").alias(SOURCE_FILE), col("next_load").alias(INGESTED_AT)
        )
        .agg(F.max(struct("publish_time", "message_id")).alias("message"))
    )
    running_window = Window.partitionBy(SOURCE_FILE).orderBy(INGESTED_AT)
    matched = file_loads.join(
        latest_messages, [SOURCE_FILE, INGESTED_AT], "left"
    ).withColumn("message", F.max("message").over(running_window))
    return matched.selectExpr(
        *file_loads.columns,
        "message.message_id",
        "message.publish_time",
        f"(unix_micros({INGESTED_AT}) - unix_micros(message.publish_time)) div 1000000 AS delay_seconds",
    )
