"""Streaming ingestion of export files."""

from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ledgermill.sources.exports import stream_exports, with_load_metadata
from ledgermill.sources.tables import LoadTable
from ledgermill.streaming.runner import StreamRun


def ingest_arriving_files(
    input_path: str, bronze_table: LoadTable, run: StreamRun
) -> StreamingQuery:
    """Append each new export found recursively under ``input_path`` to bronze, exactly once.

    The checkpoint tracks processed paths, so files can remain in the input directory. Each micro-batch is
    one load, timestamped with the batch's start time, which is preserved on replay.
    """
    # Without this, an availableNow run on a Python source would stop after replaying an interrupted batch.
    bronze_table.spark.conf.set(
        "spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true"
    )
    exports_df = stream_exports(
        bronze_table.spark, input_path, f"{run.checkpoint}/arrivals"
    )
    return run.start(
        with_load_metadata(exports_df, current_timestamp()), bronze_table.append_load
    )
