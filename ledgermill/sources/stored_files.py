"""List, read and move uploaded files on the executors, with support for arbitrary file names.

Spark's file readers skip names that start with a dot or an underscore, fail on a colon and drop a byte
order mark. Upload names are chosen by the sender, so these files are accessed through PyArrow file
systems instead: a mounted directory, HDFS, S3, GCS or Azure. Listings stay distributed as DataFrames.
"""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.scratch import materialize_with_metrics

# ``block`` is the byte offset of the file split, and ``place`` is the line number within that split.
LINE_SCHEMA = "name string, block bigint, place bigint, line_bytes binary"
BLOCK_BYTES = 16 << 20

_ENTRY_SCHEMA = (
    "name string, size_bytes bigint, updated_at timestamp, is_folder boolean"
)
_ENTRY_TYPES = (pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.bool_())
_LINE_BREAK = re.compile(rb"\r\n|\r|\n")
_PEEK_BYTES = 1 << 16


class Folder:
    """Executor-side access to a directory. ``uri`` is a qualified Hadoop path; file names are relative to it."""

    def __init__(self, uri: str) -> None:
        self._store, self._root = fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", uri), safe="/:@")
        )

    def entries(
        self, subdir: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and file info of each entry in ``subdir``, or nothing if it does not exist."""
        selector = fs.FileSelector(
            self._path(subdir), allow_not_found=True, recursive=recursive
        )
        for info in self._store.get_file_info(selector):
            yield info.path.removeprefix(self._root).lstrip("/"), info

    def lines(
        self, name: str, start: int, end: int | None, held_name: str | None = None
    ) -> pa.RecordBatch:
        """Read the lines that begin in the byte range ``[start, end)`` as a ``LINE_SCHEMA`` record batch."""
        with self._store.open_input_file(self._path(held_name or name)) as file:
            read_start = _find_line_start(file, start)
            read_end = (
                file.size()
                if end is None
                else _find_line_start(file, end) if read_start < end else read_start
            )
            lines = file.read_at(read_end - read_start, read_start).splitlines()
        columns = [
            pa.repeat(name, len(lines)),
            pa.repeat(start, len(lines)),
            pa.arange(1, len(lines) + 1),
        ]
        return pa.record_batch(
            [*columns, pa.array(lines, pa.binary())],
            ["name", "block", "place", "line_bytes"],
        )

    def read(self, name: str) -> bytes:
        with self._store.open_input_file(self._path(name)) as file:
            return file.read()

    def write(self, name: str, content: bytes) -> None:
        self._store.create_dir(posixpath.dirname(self._path(name)))
        with self._store.open_output_stream(self._path(name)) as file:
            file.write(content)

    def exists(self, name: str) -> bool:
        return self._store.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def move(self, name: str, target_dir: "Folder", new_name: str) -> None:
        """Move a file to a directory on the same file system. Do nothing if the target already exists."""
        if not target_dir.exists(new_name):
            self._store.create_dir(posixpath.dirname(target_dir._path(new_name)))
            self._store.move(self._path(name), target_dir._path(new_name))

    def _path(self, name: str) -> str:
        return f"{self._root}/{name}".rstrip("/")


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Snapshot ``name, size_bytes, updated_at`` for every file in ``folder``, listing each depth in parallel."""
    uri = FileSystem(spark, folder).qualified(folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(uri)
        for batch in batches:
            for subdir in batch["name"].to_pylist():
                entries = [
                    (name, info.size, info.mtime, not info.is_file)
                    for name, info in root.entries(subdir)
                ]
                if entries:
                    columns = map(pa.array, zip(*entries, strict=True), _ENTRY_TYPES)
                    yield pa.record_batch(
                        list(columns), ["name", "size_bytes", "updated_at", "is_folder"]
                    )

    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    listing_df = None
    while True:
        level_df = dirs_df.mapInArrow(list_entries, _ENTRY_SCHEMA)
        level_df, metrics = materialize_with_metrics(
            level_df, "listing", folders=count_if("is_folder")
        )
        listing_df = level_df if listing_df is None else listing_df.union(level_df)
        if not (recursive and metrics["folders"]):
            return listing_df.filter("NOT is_folder").drop("is_folder")
        dirs_df = (
            level_df.filter("is_folder")
            .select("name")
            .repartition(
                min(metrics["folders"], _get_default_parallelism(spark)), "name"
            )
        )


def read_file_lines(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read every line of the files listed from ``folder`` as raw bytes. Large files are split across tasks.

    If the files have moved since they were listed, a ``held_name`` column gives their current paths.
    """
    spark = listing_df.sparkSession
    uri = FileSystem(spark, folder).qualified(folder)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(uri)
        return (root.lines(**split) for batch in batches for split in batch.to_pylist())

    start_offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(BLOCK_BYTES)
    )
    end = col("start") + BLOCK_BYTES
    splits_df = listing_df.withColumn("start", explode(start_offsets)).withColumn(
        "end", when(end < col("size_bytes"), end)
    )
    file_count, total_bytes = listing_df.agg(
        count("*"), coalesce(F.sum("size_bytes"), lit(0))
    ).first()
    num_tasks = max(
        total_bytes // BLOCK_BYTES + 1, min(file_count, _get_default_parallelism(spark))
    )
    arg_columns = [
        name
        for name in ("name", "start", "end", "held_name")
        if name in splits_df.columns
    ]
    return (
        splits_df.select(arg_columns)
        .repartition(num_tasks)
        .mapInArrow(read_splits, LINE_SCHEMA)
    )


def move_files(moves: DataFrame, source_folder: str, target_folder: str) -> None:
    """Move each ``source`` to its ``target``, within one directory or between two on the same file system.

    Files are never overwritten. An existing target is first renamed to the row's ``set_aside_as``; without
    that column, the move is skipped. Moves to the same target are ordered by ``turn``, if present.
    A missing source is treated as already moved, so task retries are idempotent.
    """
    filesystem = FileSystem(moves.sparkSession, source_folder)
    uris = filesystem.qualified(source_folder), filesystem.qualified(target_folder)

    def apply_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_dir, target_dir = map(Folder, uris)
        for batch in batches:
            for row in batch.to_pylist():
                if source_dir.exists(row["source"]):
                    if "set_aside_as" in row and target_dir.exists(row["target"]):
                        target_dir.move(row["target"], target_dir, row["set_aside_as"])
                    source_dir.move(row["source"], target_dir, row["target"])
            yield batch

    partitioned_df = moves.repartition(
        _get_default_parallelism(moves.sparkSession), "target"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "turn" if "turn" in moves.columns else "source"
    )
    sorted_df.mapInArrow(apply_moves, moves.schema).write.format("noop").mode(
        "append"
    ).save()


def _get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, file.size(), _PEEK_BYTES):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        line_break = _LINE_BREAK.search(file.read_at(_PEEK_BYTES + 1, start))
        if line_break and line_break.start() < _PEEK_BYTES:
            return start + line_break.end()
    return file.size()
