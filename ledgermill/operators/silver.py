"""Clean staged rows for the ledger: drop invalid rows, filter outliers and deduplicate by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ledgermill.functions.dates import EPOCH
from ledgermill.operators.keys import PARTITION_ID, repartition_by_key
from ledgermill.operators.outliers import is_within_limit, collect_limit
from ledgermill.operators.staging import is_valid_row
from ledgermill.operators.versions import (
    high_water_mark,
    filter_loaded_after,
    newest_versions,
)
from ledgermill.rules import OUTLIER_STDDEVS
from ledgermill.schema import LEDGER_COLUMNS, LEDGER_KEY


def filter_valid_rows(staged: DataFrame) -> DataFrame:
    """Return the ledger columns of staged rows that have a complete key and a finite amount."""
    return staged.filter(is_valid_row()).select(*LEDGER_COLUMNS)


def compute_silver_threshold(
    staged: DataFrame, num_stddevs: float = OUTLIER_STDDEVS
) -> Column:
    """Eagerly compute the ledger's outlier threshold from all valid rows, including old versions and duplicates."""
    return lit(collect_limit(filter_valid_rows(staged), num_stddevs))


def filter_inliers(staged: DataFrame, threshold: Column | None = None) -> DataFrame:
    """Return the valid rows within ``threshold``, which defaults to ``compute_silver_threshold(staged)``."""
    return filter_valid_rows(staged).filter(
        is_within_limit(
            compute_silver_threshold(staged) if threshold is None else threshold
        )
    )


def clean_ledger_rows(staged: DataFrame, threshold: Column | None = None) -> DataFrame:
    """Return the latest valid ledger row for each key.

    Outliers are removed before deduplication, so a key whose latest version is an outlier keeps an older one.
    """
    return newest_versions(filter_inliers(staged, threshold))


def get_clean_keys(staged: DataFrame) -> DataFrame:
    """Return the keys that ``clean_ledger_rows`` would produce, so they can be counted without ranking versions."""
    return (
        repartition_by_key(
            filter_inliers(staged).select(*LEDGER_KEY),
            lambda hot_keys_df: hot_keys_df.distinct(),
        )
        .distinct()
        .drop(PARTITION_ID)
    )


def filter_unmerged_rows(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the staged rows loaded after the ledger's high-water mark, regardless of budget month."""
    return filter_loaded_after(staged, high_water_mark(ledger) or EPOCH)
