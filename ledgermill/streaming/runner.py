"""Run streaming queries that write each micro-batch to tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.scratch import held

Value = TypeVar("Value")

# Takes a micro-batch and a batch ID that is stable across replays.
BatchWriter = Callable[[DataFrame, str], object]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Attributes:
        checkpoint: a directory on shared storage, unique to this stream. Restarting with it resumes the stream.
        every: a trigger interval such as ``"1 minute"``. If omitted, the stream processes all available
            data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a run with the same trigger and its own checkpoint subdirectory."""
        return StreamRun(f"{self.checkpoint}/{name}", self.every)

    def start(
        self, stream_df: DataFrame, batch_writer: BatchWriter, *, stateful: bool = False
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``stream_df`` to ``batch_writer``.

        Spark replays an interrupted batch on restart. ``batch_writer`` forwards the batch ID to its
        tables, which skip writes that they have already committed. A ``stateful`` stream runs in update
        mode and emits the rows changed by each batch.
        """

        def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_id = f"stream-{query_id}-{epoch_id}"
            if stateful:
                # State is committed as rows are read, so materialize the whole batch once, even if the write is skipped.
                with held(batch_df):
                    batch_df.count()
                    batch_writer(batch_df, batch_id)
            else:
                batch_writer(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(
            "update" if stateful else "append"
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def pinned(
        self, spark: SparkSession, name: str, compute: Callable[[], Value]
    ) -> Value:
        """Return a JSON value that is computed on the stream's first start and persisted across restarts."""
        fs = FileSystem(spark, self.checkpoint)
        path = f"{self.checkpoint}/pinned/{name}.json"
        if not fs.exists(path):
            fs.write_json(path, compute())
        return fs.read_json(path)
