"""Efficient, skew-safe grouping, partitioning and joining by ledger key.

The key has eight columns and starts with a month, so sorting by it compares several columns for every
pair of rows. Groupings, windows and joins here prefix it with a hash of the key. Results are unchanged,
since the full key follows, but almost every comparison is decided by a single number.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    desc,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgermill.schema import LEDGER_KEY, PROFIT_CENTER
from ledgermill.session import (
    get_rows_per_task,
    get_shuffle_partitions,
    estimate_task_count,
)

KEY_HASH = "_key_hash"
HASHED_KEY = (KEY_HASH, *LEDGER_KEY)
_LEADING_BITS = 24

# A key counts as hot from about 10,000 rows, which a 1% sample reliably detects.
_SAMPLE_FRACTION = 0.01
_HOT_KEY_SAMPLE_THRESHOLD = 100

# The column that ``repartition_by_key`` partitions on. It is functionally dependent on the key.
PARTITION_ID = "_part"
# Rows sampled per task, and the fraction of a task's rows at which a key or co-location group counts as skewed.
_SAMPLE_ROWS_PER_TASK = 4096
_SKEW_FRACTION = 1 / 8

# Returns a random sample containing the given fraction of the rows.
Sampler = Callable[[float], DataFrame]


def with_key_hash(df: DataFrame, key: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Add ``KEY_HASH`` if it is missing. Keeping the column lets a later step reuse a shuffle.

    The leading bits depend only on the profit centre, which ``key`` must include. A profit centre's rows
    therefore sort together, and since they share most of their codes, shuffle files compress far better.
    """
    prefix = shiftleft(xxhash64(PROFIT_CENTER), 64 - _LEADING_BITS)
    key_hash = prefix.bitwiseOR(shiftrightunsigned(xxhash64(*key), _LEADING_BITS))
    return df if KEY_HASH in df.columns else df.withColumn(KEY_HASH, key_hash)


def group_by_key(df: DataFrame, key: Sequence[str] = LEDGER_KEY) -> GroupedData:
    """Group by the hash-prefixed key, for sort-based aggregates such as ``max`` of a struct."""
    return with_key_hash(df, key).groupBy(KEY_HASH, *key)


def key_window(*dependent_columns: str) -> WindowSpec:
    """Return a window per ledger key, for rows that have ``KEY_HASH`` and are shuffled by it or ``dependent_columns``."""
    return Window.partitionBy(*HASHED_KEY, *dependent_columns)


def repartition_by_key(
    df: DataFrame,
    reduce: Callable[[DataFrame], DataFrame] | None,
    key: Sequence[str] = LEDGER_KEY,
    colocate_by: str = PROFIT_CENTER,
    sample: Sampler | None = None,
) -> DataFrame:
    """Repartition into bounded tasks on a new ``PARTITION_ID`` column. Group by it and the key to avoid reshuffling.

    By default, Spark sorts or hashes a task's entire input before shuffling. That can be many millions of
    rows and saves little, because a key's few versions are in different files. Here only hot keys are
    pre-aggregated, using ``reduce`` as in ``preaggregate_hot_keys``. Keys with the same value in the key column
    ``colocate_by`` share a partition unless the group is too large: they share most codes, so they compress well.

    The partitioning is based on an eagerly collected sample and does not affect results. Input that fits in one
    task is not repartitioned. Spark never pushes a sample below a filter, so if ``df`` has an expensive filter,
    pass a ``sample`` function that samples before filtering.
    """
    key_hash = xxhash64(*key)
    group_hash = xxhash64(colocate_by)
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(_SAMPLE_ROWS_PER_TASK / rows_per_task, 1.0)
    sampled = sample(fraction) if sample else df.sample(fraction=fraction, seed=0)
    counts = (
        sampled.select(group_hash.alias("family"), key_hash.alias("key"))
        .rollup("family", "key")
        .count()
    )
    large_groups = counts.filter(
        col("count") >= rows_per_task * fraction * _SKEW_FRACTION
    ).collect()

    num_tasks = estimate_task_count(
        df.sparkSession,
        max((group["count"] for group in large_groups), default=0) / fraction,
    )
    if num_tasks is None:
        return df.withColumn(PARTITION_ID, group_hash)
    hot_keys = [group.key for group in large_groups if group.key is not None]
    if hot_keys and reduce:
        is_hot = key_hash.isin(hot_keys)
        df = df.filter(~is_hot).unionByName(reduce(df.filter(is_hot)))
    is_skewed = group_hash.isin(list({group.family for group in large_groups} - {None}))
    return df.withColumn(
        PARTITION_ID, when(is_skewed, key_hash).otherwise(group_hash)
    ).repartition(num_tasks, PARTITION_ID)


def join_on_key(
    left: DataFrame, right: DataFrame, how: str, key: Sequence[str] = LEDGER_KEY
) -> DataFrame:
    """Join two large tables that each have only a few rows per key."""
    return (
        with_key_hash(left, key)
        .join(with_key_hash(right, key), [KEY_HASH, *key], how)
        .drop(KEY_HASH)
    )


def preaggregate_hot_keys(
    df: DataFrame, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate the rows of hot ledger keys with ``reduce``, and pass all other rows through.

    The result can be shuffled by key without overloading one task. Pre-aggregating every key would
    cost a second shuffle of nearly all rows, because regular keys have almost no duplicates.
    ``reduce`` must preserve the columns and must not change the caller's downstream result.
    """
    regular_df, hot_df = split_hot_keys(df)
    return regular_df if hot_df is None else regular_df.unionByName(reduce(hot_df))


def split_hot_keys(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Add ``KEY_HASH`` and split into rows of regular ledger keys and rows of hot keys (None if there are none)."""
    hashed = with_key_hash(df)
    sample_counts = (
        hashed.select(KEY_HASH)
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy(KEY_HASH)
        .count()
    )
    # Take at most one key per task: any lower-ranked key cannot have more rows than the average task.
    hot_counts = sample_counts.filter(
        col("count") >= _HOT_KEY_SAMPLE_THRESHOLD
    ).orderBy(desc("count"))
    hot_keys = [
        row[KEY_HASH]
        for row in hot_counts.take(get_shuffle_partitions(df.sparkSession))
    ]
    if not hot_keys:
        return hashed, None
    is_hot = col(KEY_HASH).isin(hot_keys)
    return hashed.filter(~is_hot), hashed.filter(is_hot)
