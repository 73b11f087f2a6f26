"""Streaming source for export file lines that, unlike Spark's file source, does not skip hidden files."""

import json
from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.stored_files import BLOCK_BYTES, LINE_SCHEMA, Folder


def stream_file_lines(spark: SparkSession, folder: str, log_folder: str) -> DataFrame:
    """Stream lines from ``.csv`` files found recursively under ``folder``, processing each path once.

    ``log_folder`` records the files in each micro-batch and must be kept with the stream's checkpoint.
    """
    spark.dataSource.register(ArrivingFilesDataSource)
    uris = {
        name: FileSystem(spark, path).qualified(path)
        for name, path in (("folder", folder), ("log", log_folder))
    }
    return (
        spark.readStream.format(ArrivingFilesDataSource.name())
        .schema(LINE_SCHEMA)
        .options(**uris)
        .load()
    )


class ArrivingFilesDataSource(DataSource):
    """Python data source used by ``stream_file_lines``."""

    @classmethod
    def name(cls) -> str:
        return "arriving_export_files"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ArrivingFilesStreamReader(self.options["folder"], self.options["log"])


class _ArrivingFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offset counts write-ahead log entries, each listing new files and their sizes."""

    def __init__(self, folder: str, log_folder: str) -> None:
        self._folder, self._log = folder, log_folder
        self._arrivals, self._seen = 0, set()

    def initialOffset(self) -> dict:
        return {"arrivals": 0}

    def latestOffset(self) -> dict:
        log_folder = Folder(self._log)
        while log_folder.exists(f"{self._arrivals}.json"):
            self._seen.update(self._files_of(self._arrivals))
            self._arrivals += 1
        new_files = {
            name: info.size
            for name, info in Folder(self._folder).entries(recursive=True)
            if info.is_file and name.lower().endswith(".csv") and name not in self._seen
        }
        if new_files:
            log_folder.write(
                temp_name := f"draft-{uuid4().hex}", json.dumps(new_files).encode()
            )
            log_folder.move(temp_name, log_folder, f"{self._arrivals}.json")
            self._seen.update(new_files)
            self._arrivals += 1
        return {"arrivals": self._arrivals}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Split files into blocks and pack them into input partitions of about ``BLOCK_BYTES`` each."""
        partition_blocks, current_bytes = [[]], 0
        for offset in range(start["arrivals"], end["arrivals"]):
            for name, size in self._files_of(offset).items():
                for start_byte, end_byte in pairwise(
                    [*range(0, max(size, 1), BLOCK_BYTES), None]
                ):
                    if current_bytes >= BLOCK_BYTES:
                        partition_blocks.append([])
                        current_bytes = 0
                    partition_blocks[-1].append((name, start_byte, end_byte))
                    current_bytes += (end_byte or size) - start_byte
        return [InputPartition(blocks) for blocks in partition_blocks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folder = Folder(self._folder)
        return (folder.lines(*block) for block in partition.value)

    def _files_of(self, offset: int) -> dict[str, int]:
        return json.loads(Folder(self._log).read(f"{offset}.json"))
