"""Diagnostics for duplicate ledger keys in bronze, including conflicts within the latest load."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    rank,
    size,
    sort_array,
    when,
)

from ledgermill.functions.amounts import is_finite
from ledgermill.operators.keys import (
    HASHED_KEY,
    KEY_HASH,
    PARTITION_ID,
    repartition_by_key,
    group_by_key,
    preaggregate_hot_keys,
    key_window,
    split_hot_keys,
)
from ledgermill.operators.silver import filter_inliers
from ledgermill.operators.staging import has_complete_key
from ledgermill.schema import AMOUNT, SOURCE_FILE, LEDGER_KEY, INGESTED_AT


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Return complete keys with multiple rows, their finite ``amounts``, and whether those were ``revised``.

    For a hot key, only the amounts are collected in a single task. Its file and load counts stay distributed.
    """
    # Adding zero normalizes -0.0 to 0.0, which arrays would otherwise treat as distinct values.
    amount = when(is_finite(AMOUNT), col(AMOUNT) + 0.0).alias("amount")
    regular_rows, hot_rows = split_hot_keys(
        staged.filter(has_complete_key()).select(
            *LEDGER_KEY, amount, INGESTED_AT, SOURCE_FILE
        )
    )

    def aggregate_by_key(
        df: DataFrame, count_distinct: Callable[[str], Column], *partition_columns: str
    ) -> DataFrame:
        return group_by_key(df, (*LEDGER_KEY, *partition_columns)).agg(
            count("*").alias("nb_lignes"),
            count_distinct(SOURCE_FILE).alias("nb_files"),
            count_distinct(INGESTED_AT).alias("nb_loads"),
            sort_array(collect_list("amount")).alias("amounts"),
        )

    repartitioned = repartition_by_key(regular_rows.drop(KEY_HASH), reduce=None)
    # Distinct counts triple the rows and add a shuffle. Regular keys have few versions, so use collect_set instead.
    key_stats = aggregate_by_key(
        repartitioned,
        lambda column: size(collect_set(column)).cast("bigint"),
        PARTITION_ID,
    ).drop(PARTITION_ID)
    if hot_rows is not None:
        key_stats = key_stats.union(aggregate_by_key(hot_rows, F.count_distinct))
    duplicates = key_stats.filter("nb_lignes > 1").drop(KEY_HASH)
    return duplicates.withColumn(
        "distinct_amounts", expr("bigint(size(array_distinct(amounts)))")
    ).withColumn("kind", expr("if(distinct_amounts > 1, 'revised', 'identical')"))


def find_tie_conflicts(staged: DataFrame) -> DataFrame:
    """Return keys that depend on the tie-breaker because their latest inlier rows have conflicting amounts."""
    amount_ranges = preaggregate_hot_keys(
        filter_inliers(staged).selectExpr(
            *LEDGER_KEY,
            INGESTED_AT,
            SOURCE_FILE,
            "1L AS n",
            f"{AMOUNT} AS low",
            f"{AMOUNT} AS high",
        ),
        lambda hot_rows: hot_rows.groupBy(*HASHED_KEY, INGESTED_AT, SOURCE_FILE).agg(
            F.sum("n").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        ),
    )
    latest = amount_ranges.withColumn(
        "recency", rank().over(key_window().orderBy(desc(INGESTED_AT)))
    ).filter("recency = 1")
    # Rows are already sorted by key, so this window cheaply filters out the many keys without a conflict.
    conflicts = latest.withColumn(
        "open", F.min("low").over(key_window()) < F.max("high").over(key_window())
    ).filter("open")
    ties = conflicts.groupBy(*HASHED_KEY, INGESTED_AT).agg(
        F.sum("n").alias("tied_rows"),
        F.count_distinct(SOURCE_FILE).alias("tied_files"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    return ties.drop(KEY_HASH)
