"""Skew-safe joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from ledgermill.session import get_shuffle_partitions
from ledgermill.sources.scratch import materialize_with_metrics

# Session config: the maximum size, in uncompressed bytes, of a lookup table to broadcast.
BROADCAST_BYTES_SETTING = "spark.ledgermill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


class LookupTable:
    """A table with one row per key, materialized and measured once for joining to large DataFrames.

    Spark cannot know the size of an aggregate in advance. It would shuffle the large side by the join key
    before discovering that the other side is small, and if it is not, a hot key would overload one task.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]) -> None:
        self.key = list(key)
        row_bytes = octet_length(to_json(struct(*table.columns)))
        self.table, metrics = materialize_with_metrics(
            table, "lookup", bytes=F.sum(row_bytes)
        )
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self.bytes = metrics["bytes"] or 0
        self.is_small = self.bytes <= broadcast_threshold

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table (inner, left, semi or anti): broadcast if it is small, otherwise salted."""
        if self.is_small:
            return df.join(broadcast(self.table), self.key, how)
        return salted_join(df, self.table, self.key, how)


def prefilter_by_keys(
    df: DataFrame, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key is in ``candidates``, keeping all or none of each key's rows.

    Use this when other keys cannot affect the result. If the candidate keys are small enough to
    broadcast, the other rows are dropped before any shuffle. Otherwise the join would cost as much as
    it saves, so all rows are returned.
    """
    key_hash = xxhash64(*key).alias("_suspect")
    lookup = LookupTable(candidates.select(key_hash).distinct(), ["_suspect"])
    return (
        lookup.join_to(df.select("*", key_hash), "left_semi").drop("_suspect")
        if lookup.is_small
        else df
    )


def _find_hot_keys(df: DataFrame, key: Sequence[Column | str]) -> DataFrame | None:
    """Return the hashes of keys with more rows than the average task, or None. There are fewer of them than tasks."""
    rows_per_task = greatest(
        df.agg(count("*")).scalar() / get_shuffle_partitions(df.sparkSession), lit(1)
    )
    hot_keys, metrics = materialize_with_metrics(
        df.groupBy(xxhash64(*key).alias("_hot_key"))
        .count()
        .select(
            "_hot_key", ceil(col("count") / rows_per_task).cast("int").alias("_ways")
        )
        .filter("_ways > 1"),
        "hot-keys",
    )
    return hot_keys if metrics["rows"] else None


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    telltale: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a large table with one row per key, salting hot keys to spread them across tasks.

    Detecting hot keys takes an extra scan of ``df``. If the key is expensive to compute, pass as ``telltale``
    a cheap proxy that is functionally dependent on it: if no proxy value is hot, no key can be.
    """
    may_be_skewed = telltale is None or _find_hot_keys(df, [telltale]) is not None
    hot_keys = _find_hot_keys(df, key) if may_be_skewed else None
    if hot_keys is None:
        return df.join(table, list(key), how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        flagged = side.join(
            broadcast(hot_keys), xxhash64(*key) == col("_hot_key"), "left"
        )
        return flagged.withColumn("_salt", salt).drop("_hot_key", "_ways")

    num_salts = coalesce("_ways", lit(1))
    # Hashing the row values spreads a key confined to one partition, and the partition id spreads duplicate rows.
    # Both are stable across task retries.
    hashable_columns = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = add_salt(
        df, pmod(F.hash(spark_partition_id(), *hashable_columns), num_salts)
    )
    replicated = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Inner join two DataFrames whose keys can have many rows on both sides.

    On each side, a hot key's rows are hashed into buckets (strips) of about ``tile_rows`` rows, and each
    pair of left and right buckets gets its own join key. The result equals a plain join, but no single
    task processes a whole hot key. The two sides must share no columns other than ``key``.
    """
    key = list(key)
    bucket_counts = LookupTable(
        left.select(*key, lit(True).alias("_is_left"))
        .unionByName(right.select(*key, lit(False).alias("_is_left")))
        .groupBy(*key)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left_strips"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_strips"),
        )
        .filter("_left_strips * _right_strips > 1"),
        key,
    )
    if not bucket_counts.bytes:
        return left.join(right, key)

    def assign_tiles(df: DataFrame, own_column: str, other_column: str) -> DataFrame:
        own_buckets, other_buckets = (
            coalesce(f"{column}s", lit(1)) for column in (own_column, other_column)
        )
        return bucket_counts.join_to(df, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), own_buckets).alias(own_column),
            explode(sequence(lit(0), other_buckets - 1)).alias(other_column),
        )

    tile_key = ["_left_strip", "_right_strip"]
    return (
        assign_tiles(left, *tile_key)
        .join(assign_tiles(right, *reversed(tile_key)), key + tile_key)
        .drop(*tile_key)
    )
