"""Plain Parquet tables whose writes are staged and then published by renaming.

``mode("overwrite")`` deletes before it writes, and a dynamic overwrite interrupted between two monthly
partitions leaves the high-water mark ahead of the data. Each write therefore passes through three
directories under ``<parent>/_writes/<table>/``:

* ``draft/``: Spark stages the new rows. The table is unchanged, so it can be an input to the write;
* ``ready/``: a single rename commits the write, then its directories are swapped into the table. If the
  job fails partway through these renames, the table's next writer completes them;
* ``done/``: retains the replaced data and records the write ID so that retries are idempotent.

Nothing is deleted. Each table supports a single writer at a time. Reads have no side effects, and any
Parquet reader can read the table directory.
"""

import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgermill.operators.versions import high_water_mark
from ledgermill.schema import INGESTED_AT
from ledgermill.session import (
    get_shuffle_partitions,
    estimate_task_count,
    with_session_defaults,
)
from ledgermill.sources.catalog import register_external_table
from ledgermill.sources.filesystem import FileSystem, literal_path
from ledgermill.sources.scans import scan_parquet
from ledgermill.sources.scratch import held

# Validates the staged rows and raises to prevent them from being published.
Audit = Callable[[DataFrame], None]

_BATCH_PREFIX = "batch="
_LOAD_MICROS = "load_micros"
_MARK_FOLDER = "_mark"
_MARK = "_mark/newest_load.json"

# Maximum number of loads that a task writes concurrently, with one open file each.
_MAX_OPEN_LOADS = 32
# Maximum number of clustering column values to push down to Parquet as a filter.
_MAX_PUSHDOWN_VALUES = 200
# Up to this many stored bytes per new row, rewriting whole partitions is cheaper than finding the affected files.
_REWRITTEN_BYTES_PER_ROW = 32
# An upsert also compacts a partition's small files once their count exceeds this threshold.
_MOST_SMALL_FILES = 16
# Smaller files make upserts cheaper, while larger ones keep a large table's listing short. Rows per file
# therefore scale with the session's number of shuffle partitions, clamped to these bounds.
_FILE_ROWS_PER_TASK = 1 << 12
_LEAST_FILE_ROWS = 1 << 15
_MOST_FILE_ROWS = 1 << 22


class IncompleteWriteError(RuntimeError):
    """A committed write is only partially published: its job is still running or must be rerun."""


class Table:
    """A table that is overwritten in full. If no schema is declared, it is inferred from the files.

    With ``keeps_mark``, each write also persists the table's high-water mark. If ``catalog_name`` is set,
    each write updates that catalog entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        keeps_mark: bool = False,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.catalog_name: str | None = None
        self._keeps_mark = keeps_mark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        parent, name = posixpath.split(self.path)
        self._writes = f"{parent}/_writes/{name}"

    def exists(self) -> bool:
        """Return True once the first write has been committed."""
        return self._files.exists(self.path) or bool(self._unpublished())

    def read(self) -> DataFrame:
        """Read the table. A table with a declared schema is empty before its first write."""
        if self._unpublished():
            raise IncompleteWriteError(self.path)
        return (
            self._scan(self.path)
            if self.schema is None or self.exists()
            else self._no_rows()
        )

    def newest_load(self) -> datetime | None:
        """Return the high-water mark, scanning the table only if none is persisted. Writer only."""
        self.recover()
        if self._files.exists(f"{self.path}/{_MARK}"):
            return datetime.fromisoformat(self._files.read_json(f"{self.path}/{_MARK}"))
        return high_water_mark(self.read()) if self.exists() else None

    def declare(self, catalog_name: str) -> None:
        """Register the table as ``catalog_name`` for all sessions that share the catalog."""
        schema = self.schema or self._scan(self.path).schema
        register_external_table(
            self.spark, catalog_name, self.path, schema, self._partition_columns(schema)
        )

    def recover(self) -> Self:
        """Finish publishing any committed writes. Writer only; every write also calls this."""
        for write_id in self._unpublished():
            ready_dir = f"{self._writes}/ready/{write_id}"
            if self._files.exists(f"{ready_dir}/table"):
                self._files.swap(
                    f"{ready_dir}/table", self.path, keep_at=f"{ready_dir}/replaced"
                )
            self._publish_parts(ready_dir)
            if self.catalog_name:
                self.declare(self.catalog_name)
            self._files.move(ready_dir, f"{self._writes}/done/{write_id}")
        return self

    def has_write(self, write_id: str | None) -> bool:
        """Run ``recover``, then return whether ``write_id`` has been committed. Writer only."""
        self.recover()
        return write_id is not None and self._files.exists(
            f"{self._writes}/done/{write_id}"
        )

    def replace(
        self,
        rows: DataFrame,
        write_id: str | None = None,
        *,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, provided that the staged output passes the audit."""
        self._replace(partial(self._write, rows), write_id, audit)

    def _replace(
        self, write_fn: Callable[[str], None], write_id: str | None, audit: Audit | None
    ) -> None:
        if self.has_write(write_id):
            return
        staging_dir = self._new_draft()
        write_fn(f"{staging_dir}/table")
        if audit is not None:
            audit(self._scan(f"{staging_dir}/table"))
        self._store_mark(f"{staging_dir}/table", is_addition=False)
        self._publish(staging_dir, write_id)

    def _store_mark(
        self, output_dir: str, is_addition: bool, at_hand: DataFrame | None = None
    ) -> None:
        """Persist the high-water mark. Scan ``output_dir`` unless ``at_hand`` provides rows that give the same mark."""
        if self._keeps_mark:
            df = self._scan(output_dir) if at_hand is None else at_hand
            watermarks = [
                high_water_mark(df),
                self.newest_load() if is_addition else None,
            ]
            if any(watermarks):
                self._files.write_json(
                    f"{output_dir}/{_MARK}", max(filter(None, watermarks)).isoformat()
                )

    def _publish_parts(self, ready_dir: str) -> None:
        """Swap a write's directories into the table. For those in ``retired.json``, swap only individual files."""
        retired_files = (
            self._files.read_json(f"{ready_dir}/retired.json")
            if self._files.exists(f"{ready_dir}/retired.json")
            else {}
        )
        for part in self._files.subfolders(f"{ready_dir}/parts"):
            source_dir = f"{ready_dir}/parts/{part}"
            target_dir = f"{self.path}/{part}"
            backup_dir = f"{ready_dir}/replaced/{part}"
            if part not in retired_files:
                self._files.swap(source_dir, target_dir, keep_at=backup_dir)
                continue
            for name in retired_files[part]:
                if self._files.exists(f"{target_dir}/{name}"):
                    self._files.move(f"{target_dir}/{name}", f"{backup_dir}/{name}")
            for name in self._files.walk(source_dir):
                self._files.move(f"{source_dir}/{name}", f"{target_dir}/{name}")

    def _partition_columns(self, schema: StructType) -> list[str]:
        return [
            name
            for name in self._files.partition_columns(self.path)
            if name in schema.names
        ]

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _scan(self, folder: str) -> DataFrame:
        return scan_parquet(self.spark, [folder], self.schema, recursiveFileLookup=True)

    def _no_rows(self) -> DataFrame:
        columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        return self.spark.range(1).selectExpr(*columns).limit(0)

    def _new_draft(self) -> str:
        return f"{self._writes}/draft/{uuid4().hex}"

    def _unpublished(self) -> list[str]:
        return self._files.subfolders(f"{self._writes}/ready")

    def _publish(self, staging_dir: str, write_id: str | None = None) -> None:
        self.recover()
        self._files.move(
            staging_dir,
            f"{self._writes}/ready/{write_id or posixpath.basename(staging_dir)}",
        )
        self.recover()


class AppendTable(Table):
    """An append-only table with one immutable directory per batch."""

    def append(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Append ``rows``, unless ``write_id`` has already been committed."""
        if not self.has_write(write_id):
            staging_dir = self._new_batch_draft()
            self._write(rows, f"{staging_dir}/parts")
            self._store_mark(f"{staging_dir}/parts", is_addition=True)
            self._publish(staging_dir, write_id)

    def _new_batch_draft(self) -> str:
        # Once a batch directory exists, Spark's readers would silently ignore files in any other layout.
        is_first_write = not self._files.exists(f"{self._writes}/done")
        if is_first_write and not all(
            path.startswith(_BATCH_PREFIX) for path in self._files.walk(self.path)
        ):
            raise ValueError(
                f"{self.path} is not laid out in batches; copy its rows into a new table first"
            )
        return self._new_draft()

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(f"{folder}/{_BATCH_PREFIX}{uuid4()}")


class LoadTable(AppendTable):
    """An append-only table whose batches are partitioned by load time.

    The load time is read from the partition directory names. A high-water mark filter therefore prunes
    older loads at planning time, and no tasks are launched for their files.
    """

    def append_load(self, rows: DataFrame, write_id: str | None = None) -> int:
        """Append rows that share a single load time, and return the number of rows written.

        All rows go to one partition, so no sort by load is needed. The row count and partition value are
        observed during the write. Empty input leaves the table unchanged.
        """
        if self.has_write(write_id):
            return 0
        staging_dir = self._new_batch_draft()
        observation = Observation()
        metrics = count("*").alias("rows"), unix_micros(F.max(INGESTED_AT)).alias(
            "load"
        )
        rows.observe(observation, *metrics).write.parquet(f"{staging_dir}/rows")
        if observation.get["rows"]:
            self._files.move(
                f"{staging_dir}/rows",
                f"{staging_dir}/parts/{_BATCH_PREFIX}{uuid4()}/{_LOAD_MICROS}={observation.get['load']}",
            )
            self._publish(staging_dir, write_id)
        return observation.get["rows"]

    def _write(self, rows: DataFrame, folder: str) -> None:
        """Write a few loads unsorted, or range-partition many first, so that no task sorts its entire scan input."""
        row_count, load_count = rows.agg(
            count("*"), count_distinct(struct(INGESTED_AT))
        ).first()
        if load_count >= _MAX_OPEN_LOADS:
            rows = _partition_by_range(
                rows, row_count, INGESTED_AT, xxhash64(*rows.columns)
            )
        output_df = rows.withColumn(_LOAD_MICROS, unix_micros(INGESTED_AT))
        with with_session_defaults(
            output_df,
            {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_LOADS)},
        ) as unsorted_df:
            unsorted_df.write.partitionBy(_LOAD_MICROS).parquet(
                f"{folder}/{_BATCH_PREFIX}{uuid4()}"
            )

    def _scan(self, folder: str) -> DataFrame:
        df = scan_parquet(self.spark, [folder], self.schema)
        if _LOAD_MICROS in df.columns:
            df = df.withColumn(
                INGESTED_AT, timestamp_micros(col(_LOAD_MICROS).cast("bigint"))
            )
        return df.select(*self.schema.fieldNames())


class PartitionedTable(Table):
    """A table partitioned by a date or integer column and sorted within each partition.

    Rows are range-partitioned by the partition column and ``cluster_by``, so each file covers a narrow
    range, which enables data skipping. A hash salt subdivides the ranges, so that even a heavily skewed
    value is written by many tasks.

    The number of ranges is chosen to bound the rows per task, so a write first counts its input. If the
    input is expensive to compute, pass an upper bound as ``most_rows`` to skip the count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
        cluster_by: Sequence[str],
        *,
        keeps_mark: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, keeps_mark=keeps_mark)
        self.partition_by = partition_by
        self._layout = [partition_by, *cluster_by]

    def partitions(self) -> list[str]:
        """List the partition values that have a directory. Writer only."""
        prefix = f"{self.partition_by}="
        folders = self._files.subfolders(self.recover().path)
        return [
            folder.removeprefix(prefix)
            for folder in folders
            if folder.startswith(prefix)
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``rows``. There is one per directory, so the list is small."""
        return sorted(self._rows_by_partition(rows))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing any others. Writer only."""
        return self._read_below(self._stored_folders(partitions)).drop("_file")

    def matching(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the existing rows whose key, as defined in ``upsert``, appears in ``rows``. Writer only."""
        # Finding the partitions requires a pass over ``rows``, so skip it if the table does not exist yet.
        partition_dirs = (
            self._stored_folders(self.partitions_of(rows)) if self.exists() else []
        )
        candidates_df = self._read_near(rows, partition_dirs)
        return candidates_df.join(
            rows.select(*key_columns).distinct(), list(key_columns), "left_semi"
        ).select(*self.schema.names)

    def replace(
        self,
        rows: DataFrame,
        write_id: str | None = None,
        *,
        audit: Audit | None = None,
        most_rows: int | None = None,
    ) -> None:
        self._replace(partial(self._write, rows, most_rows=most_rows), write_id, audit)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        write_id: str | None = None,
        *,
        most_rows: int | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``. Those that receive no rows are truncated."""
        if not self.has_write(write_id):
            staging_dir = self._new_draft()
            self._write(rows, f"{staging_dir}/parts", most_rows)
            if self._keeps_mark:
                # The overwritten rows may include the latest load, so invalidate the persisted high-water mark.
                self._files.make_folder(f"{staging_dir}/parts/{_MARK_FOLDER}")
            self._publish_partitions(staging_dir, partitions, {}, write_id)

    def partitions_replaced_by(self, write_id: str) -> list[str]:
        """Return the partitions affected by a committed ``replace_partitions`` or ``upsert``."""
        return self._files.read_json(f"{self._writes}/done/{write_id}/partitions.json")

    def upsert(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        write_id: str | None = None,
        *,
        precedence: Sequence[str] = (),
        keep: Column | None = None,
    ) -> list[str]:
        """Upsert ``rows``, which must be unique on ``key_columns``, and return the affected partitions.

        The key must determine the partition and clustering columns. Only files that share a combination of
        those values with ``rows`` are rewritten, using a single shuffle; a batch comparable in size to its
        partitions rewrites them in full. An existing row is retained if its ``precedence`` values are
        greater, and a key is deleted if its selected row fails the ``keep`` predicate.

        ``rows`` is read several times, so it is cached during the upsert unless the caller has cached it.
        """
        if self.has_write(write_id):
            return self.partitions_replaced_by(write_id)
        staging_dir = self._new_draft()
        batch_df = rows.select(*self.schema.names)
        with nullcontext() if rows.is_cached else held(batch_df):
            row_counts = self._rows_by_partition(batch_df)
            partitions = sorted(row_counts)
            partition_dirs = self._stored_folders(partitions)
            stored_bytes = sum(
                self._files.bytes_below(f"{self.path}/{folder}")
                for folder in partition_dirs
            )
            is_sparse = stored_bytes > _REWRITTEN_BYTES_PER_ROW * sum(
                row_counts.values()
            )
            full_rewrite_dirs, retired_files = (
                self._files_to_rewrite(batch_df, partition_dirs)
                if is_sparse
                else (partition_dirs, {})
            )
            retired_paths = [
                f"{folder}/{name}"
                for folder in retired_files
                for name in retired_files[folder]
            ]
            existing_df = self._read_below(full_rewrite_dirs + retired_paths).drop(
                "_file"
            )
            changes_df = (
                batch_df
                if keep is None or precedence
                else self._kept_or_removing(batch_df, keep, partition_dirs)
            )
            merged_df = self._merged(
                existing_df,
                changes_df,
                key_columns,
                precedence,
                existing_df.count() + sum(row_counts.values()),
            )
            self._write_in_order(
                merged_df if keep is None else merged_df.filter(keep),
                f"{staging_dir}/parts",
            )
            # If only an equally recent or later load can supersede a new row, the batch determines the high-water mark.
            use_batch_watermark = keep is None and (
                not precedence or precedence[0] == INGESTED_AT
            )
            self._store_mark(
                f"{staging_dir}/parts",
                is_addition=True,
                at_hand=batch_df if use_batch_watermark else None,
            )
        self._publish_partitions(staging_dir, partitions, retired_files, write_id)
        return partitions

    def _kept_or_removing(
        self, batch_df: DataFrame, keep: Column, partition_dirs: list[str]
    ) -> DataFrame:
        """Drop no-op deletes: rows that fail ``keep`` and fall outside the existing ``partition_dirs``."""
        partition_type = self.schema[self.partition_by].dataType
        partition_values = [
            lit(folder.partition("=")[2]).cast(partition_type)
            for folder in partition_dirs
        ]
        return batch_df.filter(keep | col(self.partition_by).isin(partition_values))

    def _merged(
        self,
        existing_df: DataFrame,
        batch_df: DataFrame,
        key_columns: Sequence[str],
        precedence: Sequence[str],
        row_count: int,
    ) -> DataFrame:
        """Merge to one row per key. Range partitioning co-locates each key, so ranking needs no extra shuffle."""
        combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
            batch_df.withColumn("_is_new", lit(True))
        )
        # Hashes do not compress, so add the salt column only after the shuffle.
        salt = xxhash64(*key_columns)
        partitioned_df = _partition_by_range(
            combined_df, row_count, *self._layout, salt
        ).withColumn("_spread", salt)
        key_window = Window.partitionBy(
            *dict.fromkeys([*self._layout, "_spread", *key_columns])
        )
        rank = row_number().over(
            key_window.orderBy(*map(desc, [*precedence, "_is_new"]))
        )
        return (
            partitioned_df.withColumn("_rank", rank)
            .filter("_rank = 1")
            .select(*self.schema.names)
        )

    def _rows_by_partition(self, rows: DataFrame) -> dict[str, int]:
        counts_df = rows.groupBy(self.partition_by).count()
        return dict(
            counts_df.select(col(self.partition_by).cast("string"), "count").collect()
        )

    def _files_to_rewrite(
        self, batch_df: DataFrame, partition_dirs: list[str]
    ) -> tuple[list[str], dict[str, list[str]]]:
        """Return the directories that an upsert rewrites in full, and the files to rewrite in each of the others."""
        candidates_df = (
            self._read_near(batch_df, partition_dirs)
            .select(*self._layout, "_file")
            .distinct()
        )
        matched_files_df = candidates_df.join(
            batch_df.select(*self._layout).distinct(), self._layout, "left_semi"
        ).select("_file")
        listing_df = self.spark.read.format("binaryFile").load(
            [literal_path(f"{self.path}/{name}") for name in partition_dirs]
        )
        files_df = listing_df.select(_relative_file_path(), "length").unionByName(
            matched_files_df, allowMissingColumns=True
        )
        file_stats_df = files_df.groupBy("_file").agg(
            F.max("length").alias("length"), (count("*") > 1).alias("is_hit")
        )

        # A file counts as small if its size in bytes is below the row limit per file.
        stats_by_dir = {folder: [] for folder in partition_dirs}
        small_file_bytes = self._rows_per_file()
        for path, length, is_matched in file_stats_df.collect():
            folder, name = path.split("/")
            stats_by_dir[folder].append((name, is_matched, length < small_file_bytes))
        full_rewrite_dirs, retired_files = [], {}
        for folder, file_stats in stats_by_dir.items():
            needs_compaction = (
                sum(is_small for *_, is_small in file_stats) > _MOST_SMALL_FILES
            )
            rewrite_names = [
                name
                for name, is_matched, is_small in file_stats
                if is_matched or (is_small and needs_compaction)
            ]
            if len(rewrite_names) == len(file_stats):
                full_rewrite_dirs.append(folder)
            else:
                retired_files[folder] = rewrite_names
        return full_rewrite_dirs, retired_files

    def _read_near(self, rows: DataFrame, partition_dirs: list[str]) -> DataFrame:
        """Read a superset of the rows sharing clustering values with ``rows``. Small value sets are pushed down."""
        existing_df = self._read_below(partition_dirs)
        if partition_dirs:
            cluster_values = (
                rows.select(*self._layout[1:])
                .distinct()
                .limit(_MAX_PUSHDOWN_VALUES + 1)
                .toArrow()
            )
            for name in (
                cluster_values.column_names
                if cluster_values.num_rows <= _MAX_PUSHDOWN_VALUES
                else ()
            ):
                existing_df = existing_df.filter(
                    col(name).isin(cluster_values[name].unique().to_pylist())
                )
        return existing_df

    def _stored_folders(self, partitions: Collection[str]) -> list[str]:
        self.recover()
        partition_dirs = [f"{self.partition_by}={value}" for value in partitions]
        return [
            folder
            for folder in partition_dirs
            if self._files.exists(f"{self.path}/{folder}")
        ]

    def _read_below(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given directories and files of the table, adding each row's source file as ``_file``."""
        if not relative_paths:
            return self._no_rows()
        full_paths = [f"{self.path}/{path}" for path in relative_paths]
        df = scan_parquet(
            self.spark,
            full_paths,
            self.schema,
            _relative_file_path(),
            basePath=self.path,
        )
        return df.select(*self.schema.names, "_file")

    def _publish_partitions(
        self,
        staging_dir: str,
        partitions: Collection[str],
        retired_files: Mapping[str, list[str]],
        write_id: str | None,
    ) -> None:
        partition_dirs = {f"{self.partition_by}={value}" for value in partitions}
        written_dirs = set(self._files.subfolders(f"{staging_dir}/parts")) - {
            _MARK_FOLDER
        }
        if not written_dirs <= partition_dirs:
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(written_dirs - partition_dirs)}"
            )
        for empty_dir in partition_dirs - written_dirs:
            self._files.make_folder(f"{staging_dir}/parts/{empty_dir}")
        self._files.write_json(f"{staging_dir}/partitions.json", sorted(partitions))
        if retired_files:
            self._files.write_json(f"{staging_dir}/retired.json", retired_files)
        self._files.make_folder(self.path)
        self._publish(staging_dir, write_id)

    def _partition_columns(self, schema: StructType) -> list[str]:
        return [self.partition_by]

    def _write(
        self, rows: DataFrame, folder: str, most_rows: int | None = None
    ) -> None:
        columns = self.schema.names
        row_count = rows.count() if most_rows is None else most_rows
        self._write_in_order(
            _partition_by_range(
                rows.select(*columns), row_count, *self._layout, xxhash64(*columns)
            ),
            folder,
        )

    def _write_in_order(self, partitioned_df: DataFrame, folder: str) -> None:
        writer = partitioned_df.sortWithinPartitions(*self._layout).write.option(
            "maxRecordsPerFile", self._rows_per_file()
        )
        writer.partitionBy(self.partition_by).parquet(folder)

    def _rows_per_file(self) -> int:
        default_row_limit = min(
            max(
                _FILE_ROWS_PER_TASK * get_shuffle_partitions(self.spark),
                _LEAST_FILE_ROWS,
            ),
            _MOST_FILE_ROWS,
        )
        return (
            max(int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile")), 0)
            or default_row_limit
        )

    def _scan(self, folder: str) -> DataFrame:
        return scan_parquet(self.spark, [folder], self.schema).select(
            *self.schema.fieldNames()
        )


def _partition_by_range(
    rows: DataFrame, row_count: int, *range_columns: Column | str
) -> DataFrame:
    """Range-partition up to ``row_count`` rows so that each task can sort its partition in memory."""
    num_tasks = estimate_task_count(rows.sparkSession, row_count)
    return (
        rows.repartitionByRange(*range_columns)
        if num_tasks is None
        else rows.repartitionByRange(num_tasks, *range_columns)
    )


def _relative_file_path() -> Column:
    return substring_index("_metadata.file_path", "/", -2).alias("_file")


def overwrite_table(
    rows: DataFrame, path: str, catalog_name: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.catalog_name = catalog_name
    table.replace(rows)
    return table.read()
