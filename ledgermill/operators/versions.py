"""Deduplicate versions by ledger key and select new loads using a high-water mark."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, unix_micros

from ledgermill.functions.dates import from_micros
from ledgermill.operators.keys import (
    HASHED_KEY,
    KEY_HASH,
    PARTITION_ID,
    Sampler,
    repartition_by_key,
    preaggregate_hot_keys,
    key_window,
    with_key_hash,
)
from ledgermill.operators.running import with_running_totals, with_day_slices
from ledgermill.schema import AMOUNT, SOURCE_FILE, LEDGER_KEY, INGESTED_AT, PERIOD_TYPE

# The latest load takes precedence. The other columns break ties, so the result is independent of row order.
VERSION_PRECEDENCE = (INGESTED_AT, SOURCE_FILE, AMOUNT, PERIOD_TYPE)


def newest_versions(rows: DataFrame, sample: Sampler | None = None) -> DataFrame:
    """Return the latest full row per ledger key, ranked by ``VERSION_PRECEDENCE`` descending with nulls last.

    Versions are ranked in tasks of bounded size. For hot keys, Spark applies the row number filter
    within each task before the shuffle, so a task emits one row per key regardless of skew.
    See ``repartition_by_key`` for ``sample``.
    """

    def deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
        version_rank = row_number().over(
            key_window(*partition_cols).orderBy(*map(desc, VERSION_PRECEDENCE))
        )
        return (
            with_key_hash(df)
            .withColumn("_recency", version_rank)
            .filter("_recency = 1")
            .select(*rows.columns)
        )

    return deduplicate(
        repartition_by_key(rows, deduplicate, sample=sample), PARTITION_ID
    )


def deduplicate_per_load(rows: DataFrame) -> DataFrame:
    """Return the highest-precedence source file and amount for each ledger key and load.

    The result is partitioned and sorted by key and load, so windows using ``key_window`` add no shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        top_versions_df = df.groupBy(*HASHED_KEY, INGESTED_AT).agg(
            F.max(struct(SOURCE_FILE, AMOUNT)).alias("winner")
        )
        return top_versions_df.select(*HASHED_KEY, INGESTED_AT, "winner.*")

    return deduplicate(
        preaggregate_hot_keys(
            rows.select(*LEDGER_KEY, INGESTED_AT, SOURCE_FILE, AMOUNT), deduplicate
        ).repartition(KEY_HASH)
    )


def with_load_numbers(loads: DataFrame) -> DataFrame:
    """Add ``load_no``, a 1-based chronological sequence number, to a DataFrame with one row per load."""
    numbered_df = with_running_totals(
        with_day_slices(loads, INGESTED_AT), [], [INGESTED_AT], {"loads": lit(1)}
    )
    return numbered_df.select(*loads.columns, col("loads_through").alias("load_no"))


def high_water_mark(rows: DataFrame) -> datetime | None:
    """Return the latest ingestion timestamp in ``rows``, or ``None`` if there are no rows."""
    return from_micros(rows.agg(unix_micros(F.max(INGESTED_AT))).first()[0])


def filter_loaded_after(rows: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows loaded strictly after ``watermark``. Using a literal lets Parquet scans skip older files."""
    return rows if watermark is None else rows.filter(col(INGESTED_AT) > lit(watermark))
