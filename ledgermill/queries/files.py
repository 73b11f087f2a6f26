"""Queries on landing uploads and export files ingested into bronze."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.analysis import files
from ledgermill.functions.dates import MONTH_COLUMNS
from ledgermill.plans.routing import plan_moves
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import (
    read_bronze,
    read_staged,
    write_scratch_table,
    make_scratch_table_path,
)
from ledgermill.sources.inputs import (
    EXPORT_LINES,
    LISTING,
    NOTIFICATIONS,
    Inputs,
    read_input,
)
from ledgermill.sources.tables import Table


def route_landing_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the routing decision for each message, and write the ``moves`` and ``refusals`` tables."""
    return plan_moves(
        read_input(spark, inputs, NOTIFICATIONS),
        read_input(spark, inputs, LISTING),
        moves=Table(spark, make_scratch_table_path(spark, "moves")),
        refusals=Table(spark, make_scratch_table_path(spark, "refusals")),
    )


ROUTE_LANDING_FILES_SQL = f"""
WITH judged AS (
    SELECT message_id, bucket_name, object_name,
           CASE WHEN decision <> 'accepted' THEN decision
                WHEN updated_at IS NOT NULL AND row_number() OVER earliest = 1 THEN 'routed'
                ELSE 'source_missing' END AS decision
    FROM {sql.MESSAGES} LEFT JOIN storage_objects USING (bucket_name, object_name)
    WINDOW earliest AS (PARTITION BY bucket_name, object_name ORDER BY publish_time, message_id)
)
SELECT *, if(decision = 'routed', 'pending/' || object_name, NULL) AS destination FROM judged
"""


def landing_leftovers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the uploads still in a landing bucket, with the cause for each."""
    return files.find_unrouted_uploads(
        read_input(spark, inputs, LISTING), read_input(spark, inputs, NOTIFICATIONS)
    )


LANDING_LEFTOVERS_SQL = f"""
WITH raw_zone AS (SELECT object_name FROM storage_objects WHERE bucket_name = 'raw-zone'),
uploads AS (
    SELECT bucket_name, object_name, size_bytes, updated_at, count(message_id) AS nb_messages
    FROM storage_objects LEFT JOIN {sql.MESSAGES} USING (bucket_name, object_name)
    WHERE bucket_name <> 'raw-zone' AND object_name NOT LIKE '%/' AND object_name NOT LIKE '%.keep'
    GROUP BY ALL
)
SELECT *, CASE WHEN lower(object_name) NOT LIKE '%.csv' THEN 'wrong_extension'
               WHEN 'pending/' || object_name IN (FROM raw_zone) OR 'processing/' || object_name IN (FROM raw_zone)
                 OR 'processed/' || object_name IN (FROM raw_zone) THEN 'half_moved'
               WHEN nb_messages = 0 THEN 'unannounced'
               ELSE 'awaiting_routing' END AS cause
FROM uploads
"""


def raw_zone_file_states(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the raw zone listing with bronze to flag stuck, reloaded, lost and unreachable files."""
    return files.get_file_states(
        read_input(spark, inputs, LISTING), read_bronze(spark, inputs)
    )


RAW_ZONE_FILE_STATES_SQL = """
WITH paths AS (
    SELECT object_name AS path, NULL::TIMESTAMPTZ AS load FROM storage_objects WHERE bucket_name = 'raw-zone'
    UNION ALL SELECT _source_file, _ingested_at FROM budget_bronze
),
seen AS (
    SELECT path[instr(path, '/') + 1:] AS file_name, list(split_part(path, '/', 1)) FILTER (load IS NULL) AS folders,
           count(*) - count(load) AS copies, count(DISTINCT load) AS nb_loads, count(load) AS nb_lignes
    FROM paths
    WHERE regexp_matches(path, '^(pending|processing|processed)/') AND path NOT LIKE '%/' AND path NOT LIKE '%.keep'
    GROUP BY ALL
)
SELECT file_name,
       CASE WHEN 'processing' IN folders THEN 'processing' WHEN 'pending' IN folders THEN 'pending'
            WHEN 'processed' IN folders THEN 'processed' ELSE 'absent' END AS state,
       copies, nb_loads, nb_lignes,
       CASE WHEN state = 'processing' THEN 'stuck' WHEN nb_loads > 1 THEN 'reloaded'
            WHEN state = 'absent' THEN 'lost' WHEN state = 'processed' THEN 'archived'
            WHEN nb_loads = 1 THEN 'not_moved'
            WHEN file_name LIKE '%/%' OR file_name NOT LIKE '%.csv' THEN 'unreachable'
            ELSE 'waiting' END AS finding
FROM seen
"""


def arrival_to_load_delay(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the delay between each file's load and its latest preceding storage notification."""
    return files.compute_load_delays(
        read_bronze(spark, inputs), read_input(spark, inputs, NOTIFICATIONS)
    )


ARRIVAL_TO_LOAD_DELAY_SQL = f"""
SELECT DISTINCT ON (_source_file, _ingested_at) _source_file, _ingested_at, nb_lignes, message_id, publish_time,
       (epoch_us(_ingested_at) - epoch_us(publish_time)) // 1000000 AS delay_seconds
FROM (SELECT _source_file, _ingested_at, count(*) AS nb_lignes FROM budget_bronze GROUP BY ALL)
LEFT JOIN {sql.MESSAGES} ON 'pending/' || object_name = _source_file AND publish_time <= _ingested_at
ORDER BY publish_time DESC, message_id DESC
"""


def export_line_quarantine(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Quarantine and return export lines that would be padded, truncated or loaded with a null amount."""
    return write_scratch_table(
        files.find_malformed_lines(read_input(spark, inputs, EXPORT_LINES)),
        "quarantine",
    )


EXPORT_LINE_QUARANTINE_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(written[-1], '"[^"]*') THEN 'open_quote'
            WHEN len(fields) < 10 THEN 'too_few_fields'
            WHEN len(fields) > 10 THEN 'too_many_fields'
            WHEN NOT regexp_full_match(fields[10], {sql.NUMBER_PATTERN}) THEN 'bad_number' END AS problem,
       len(fields)::INT AS field_count, line_text
FROM {sql.EXPORT_FIELDS} WHERE lower(file_name) LIKE '%.csv' AND problem IS NOT NULL
"""


def duplicate_export_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Identify export files that duplicate another file's lines under a different name."""
    return files.find_duplicate_files(read_input(spark, inputs, EXPORT_LINES))


DUPLICATE_EXPORT_FILES_SQL = """
WITH contents AS (
    SELECT file_name, count(line) AS nb_lines,
           coalesce(string_agg(line, ' ' ORDER BY line), 'empty ' || file_name) AS content
    FROM (SELECT *, if(regexp_full_match(hex(line_bytes), '(20|09)*'), NULL, hex(line_bytes)) AS line FROM export_lines)
    GROUP BY file_name
)
SELECT file_name, nb_lines, min(file_name) OVER same AS original_file, count(*) OVER same AS group_size
FROM contents WINDOW same AS (PARTITION BY content)
"""


def month_file_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count rows by file and calendar month to check that each export covers a full budget year."""
    return files.compute_month_coverage(read_staged(spark, inputs))


MONTH_FILE_COVERAGE_SQL = f"""
SELECT _source_file,
       {", ".join(f"count(*) FILTER (month(month_start_date) = {n}) AS {name}" for n, name in MONTH_COLUMNS.items())},
       count(*) - count(month_start_date) AS bad_month_rows,
       min(month_start_date) AS first_month, max(month_start_date) AS last_month,
       count(DISTINCT month_start_date) = 12 AND count(DISTINCT year(month_start_date)) = 1 AS full_year
FROM {sql.STAGED} GROUP BY _source_file
"""
