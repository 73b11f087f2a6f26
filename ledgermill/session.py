"""Spark session configuration and tuning helpers."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark import SparkConf
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance, never results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow generated code to be reused across stages and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Code columns compress to a few bytes per row, so a default split would hold about 20 million rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # The default INT96 has no Parquet statistics, so a high-water mark filter could not skip old loads.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Session config for the approximate maximum rows per sort or aggregation task. Spark sizes tasks by compressed
# bytes, but a ledger row is about 30 times larger in memory than on disk.
ROWS_PER_TASK_SETTING = "spark.ledgermill.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1 << 19
# Maximum factor by which the task count is increased to use idle cores.
_MAX_SUBTASKS = 4


def build_session(
    app_name: str = "ledgermill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying any ``SQL_DEFAULTS`` not set here or by spark-submit."""
    conf = SparkConf().setAll(list({**_STARTUP_SETTINGS, **(settings or {})}.items()))
    spark = SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the session's approximate maximum number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, rows: float) -> int | None:
    """Estimate the task count for a row count. Return ``None`` if one task is enough, since any count then works."""
    min_tasks = math.ceil(rows / get_rows_per_task(spark))
    return (
        max(
            min_tasks,
            min(min_tasks * _MAX_SUBTASKS, spark.sparkContext.defaultParallelism),
        )
        if min_tasks > 1
        else None
    )


def get_setting_as_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting with a value such as ``32m`` into bytes."""
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of ``spark`` and apply ``overrides``."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        try:
            new_session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can add application-level settings to a session. These do not affect query plans.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    return new_session


@contextmanager
def in_session(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield ``rows`` in another session of the same application, using a global temp view."""
    view_name = f"rows_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_session_defaults(
    rows: DataFrame, defaults: Mapping[str, str]
) -> AbstractContextManager[DataFrame]:
    """Bind ``rows`` to a cloned session with ``defaults`` for unset keys, without affecting concurrent jobs."""
    return in_session(
        rows,
        clone_session(rows.sparkSession, {**defaults, **rows.sparkSession.conf.getAll}),
    )
