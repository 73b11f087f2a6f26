"""Ingest export files into bronze, either in place or through the raw zone's three directories."""

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    regexp_replace,
    when,
)

from ledgermill.functions.object_names import PENDING, PROCESSED, PROCESSING, is_export
from ledgermill.sources.catalog import ensure_namespace
from ledgermill.sources.exports import (
    parse_export_lines,
    split_input_path,
    read_exports,
    with_load_metadata,
)
from ledgermill.sources.filesystem import FileSystem, literal_path
from ledgermill.sources.scratch import materialize_with_metrics
from ledgermill.sources.stored_files import list_files, move_files, read_file_lines
from ledgermill.sources.tables import LoadTable, Table

log = logging.getLogger(__name__)

# Load manifest schema: each file's source path, path during processing and archive path.
_RECORD_SCHEMA = (
    "file_name string, held_name string, final_name string, size_bytes bigint"
)

# Subdirectory prefix for pending files whose names collide with files still in ``processing/``.
_REDELIVERY_MARKER = "_delivered-again-"


def ingest(
    input_path: str,
    bronze: LoadTable,
    load_time: datetime | None = None,
    run_id: str | None = None,
) -> int:
    """Append the exports at ``input_path`` to bronze as one load and return the row count.

    The path is a directory, optionally followed by a glob pattern (``*.csv`` by default). Files are
    left in place, so a later run reloads them unless it has the same ``run_id``.
    ``load_time`` defaults to now. Nothing is written if there are no rows.
    """
    if bronze.has_write(run_id):
        log.info("run %s has already loaded its files", run_id)
        return 0
    return _append_load(
        read_exports(bronze.spark, *split_input_path(input_path)),
        bronze,
        load_time,
        run_id,
    )


def ingest_to_catalog_table(
    spark: SparkSession,
    input_path: str,
    table_name: str,
    load_time: datetime | None = None,
) -> int:
    """Like ``ingest``, but append to a bronze catalog table, creating it if it does not exist.

    The table may have been written by another tool. Its format, partitioning and existing rows are preserved.
    """
    df = with_load_metadata(
        read_exports(spark, *split_input_path(input_path)),
        load_time or datetime.now(UTC),
    )
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    if spark.catalog.tableExists(table_name):
        observed_df.select(*spark.table(table_name).columns).write.insertInto(
            table_name
        )
    else:
        ensure_namespace(spark, table_name)
        observed_df.write.saveAsTable(table_name)
    log.info("appended %d rows to %s", observation.get["rows"], table_name)
    return observation.get["rows"]


def _append_load(
    df: DataFrame, bronze: LoadTable, load_time: datetime | None, write_id: str | None
) -> int:
    row_count = bronze.append_load(
        with_load_metadata(df, load_time or datetime.now(UTC)), write_id
    )
    log.info("appended %d rows to %s", row_count, bronze.path)
    return row_count


class RawZone:
    """A directory whose exports move from ``pending/`` through ``processing/`` to ``processed/`` exactly once.

    After an interrupted run, a file in ``processing/`` may or may not be in bronze. Each load therefore first
    writes a manifest of its files to ``_loads/open/<id>``. The next run checks whether bronze committed that ID
    and either archives or reprocesses the files. Recovery does not depend on file names, so a new delivery
    may reuse the name of an old one. Files are listed, read and renamed on the executors.
    """

    def __init__(self, root: str, bronze: LoadTable) -> None:
        self._spark, self._bronze = bronze.spark, bronze
        self._files = FileSystem(bronze.spark, root)
        self._root = self._files.qualified(root)
        self._loads = f"{self._root}/_loads"

    def ingest(self, load_time: datetime | None = None) -> int:
        """Append pending exports and uncommitted files from interrupted runs as one load; return the row count.

        ``_source_file`` is the path at which this run found the file.
        """
        for load_id in self._files.subfolders(f"{self._loads}/open"):
            self._close(load_id)
        load_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex}"
        manifest_df, metrics = materialize_with_metrics(
            self._waiting_files(load_id), "waiting-files"
        )
        if not metrics["rows"]:
            return 0
        manifest_df.write.parquet(f"{self._loads}/open/{load_id}")
        moves_df = manifest_df.selectExpr(
            "file_name AS source", "held_name AS target"
        ).filter("source <> target")
        move_files(moves_df, self._root, self._root)
        df = parse_export_lines(
            read_file_lines(
                manifest_df.withColumnRenamed("file_name", "name"), self._root
            ),
            col("name"),
        )
        row_count = _append_load(df, self._bronze, load_time, load_id)
        self._close(load_id)
        return row_count

    def loaded_files(self) -> DataFrame:
        """Return the source path (``file_name``) and archive path (``final_name``) of each file in a completed load."""
        return (
            Table(self._spark, f"{self._loads}/done", _RECORD_SCHEMA)
            .read()
            .select("file_name", "final_name")
        )

    def _waiting_files(self, load_id: str) -> DataFrame:
        processing_df, pending_df = (
            list_files(self._spark, f"{self._root}/{state}").filter(is_export("name"))
            for state in (PROCESSING, PENDING)
        )
        redelivery_dirs_df = processing_df.select(
            "name", lit(f"{_REDELIVERY_MARKER}{load_id}").alias("detour")
        )
        files_df = processing_df.withColumn("state", lit(PROCESSING)).unionByName(
            pending_df.join(redelivery_dirs_df, "name", "left").withColumn(
                "state", lit(PENDING)
            ),
            allowMissingColumns=True,
        )
        original_name = regexp_replace(
            "name", f"^{_REDELIVERY_MARKER}[0-9T]+-[0-9a-f]+/", ""
        )
        return files_df.select(
            concat_ws("/", "state", "name").alias("file_name"),
            concat_ws("/", lit(PROCESSING), "detour", "name").alias("held_name"),
            concat_ws("/", lit(PROCESSED), original_name).alias("final_name"),
            "size_bytes",
        )

    def _close(self, load_id: str) -> None:
        manifest_path = f"{self._loads}/open/{load_id}"
        is_committed = self._bronze.has_write(load_id)
        if is_committed:
            processing_path = col("held_name")
            moves_df = (
                self._spark.read.schema(_RECORD_SCHEMA)
                .parquet(literal_path(manifest_path))
                .select(
                    processing_path.alias("source"),
                    col("final_name").alias("target"),
                    # Back up any earlier delivery with the same name: it is the audit trail for its bronze rows.
                    concat(lit(f"_loads/replaced/{load_id}/"), processing_path).alias(
                        "set_aside_as"
                    ),
                    when(
                        processing_path.startswith(
                            f"{PROCESSING}/{_REDELIVERY_MARKER}"
                        ),
                        processing_path,
                    ).alias("turn"),
                )
            )
            move_files(moves_df, self._root, self._root)
        self._files.move(
            manifest_path,
            f"{self._loads}/{'done' if is_committed else 'abandoned'}/{load_id}",
        )
