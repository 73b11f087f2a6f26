"""Cache intermediate results temporarily or materialize them in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgermill.sources.filesystem import literal_path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermill-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that no other run uses, under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/ledgermill/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage and tolerates executor loss. Unlike an RDD checkpoint, the output is
    columnar and has size statistics, enabling column pruning and better join planning downstream.
    """
    path = make_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect its row count (key ``rows``) and the named aggregates in one pass."""
    observation = Observation()
    metric_columns = [
        value.alias(name) for name, value in {"rows": count("*"), **aggregates}.items()
    ]
    return (
        materialize(rows.observe(observation, *metric_columns), prefix),
        observation.get,
    )


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
