"""Running totals and exact medians for groups that are too large for one task.

A window function processes a whole group in one task. These operators range-partition the rows into
slices instead: each slice computes a local running total, offset by the total of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    width_bucket,
)
from pyspark.sql.types import ArrayType

from ledgermill.functions.dates import time_bucket
from ledgermill.operators.joins import LookupTable
from ledgermill.session import get_shuffle_partitions

SLICE = "_slice"

# Sampled boundaries produce uneven slices; using several slices per task reduces the skew.
_SLICES_PER_TASK = 4

# The quantile sketch has a relative rank error of at most 1 / accuracy. The median bounds allow several times that.
_SKETCH_ACCURACY = 1000
_MEDIAN_LOWER_QUANTILE = 0.495


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``SLICE``, an ID that is non-decreasing in ``order_by`` and splits the rows into similarly sized ranges.

    A few boundaries per task are sampled and collected once. Rows are assigned by binary search over
    these boundaries, so the assignment is deterministic across plan branches and task retries.
    """
    sort_key = struct(*order_by)
    sort_keys_df = df.select(*order_by)
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample_df = sort_keys_df.sample(
        fraction=num_slices / max(df.count(), num_slices), seed=0
    )
    boundaries = sample_df.agg(
        transform(sort_array(collect_list(sort_key)), lambda x: to_json(x))
    ).first()[0]

    sliced_df = df.withColumn(SLICE, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        # Each iteration bisects the current ranges, so it needs only their midpoint boundaries.
        midpoints = lit(f"[{', '.join(boundaries[(1 << bit) - 1 :: 2 << bit])}]")
        is_upper_half = (
            get(from_json(midpoints, ArrayType(sort_keys_df.schema)), SLICE) <= sort_key
        )
        sliced_df = sliced_df.withColumn(
            SLICE, col(SLICE) * 2 + when(is_upper_half, 1).otherwise(0)
        )
    return sliced_df


def with_day_slices(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``SLICE`` as the timestamp's day. Triggers no Spark job and suits data spread over time, such as loads."""
    return df.withColumn(SLICE, time_bucket(timestamp_col, timedelta(days=1)))


def with_running_totals(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each measure, add ``<name>_through`` (inclusive running total) and ``<name>_all`` (group total).

    Within a group, ``order_by`` must be unique and ``SLICE`` must be non-decreasing in that order. The
    ``group_by`` columns must not be null.
    """
    slice_keys = [*group_by, SLICE]
    # These windows process one row per slice, regardless of the group's size.
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = sliced_df.groupBy(*slice_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    offsets_df = subtotals_df.select(
        *slice_keys,
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"{name}_through"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_all") for name in measures],
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{name}_through": col(f"{name}_through") + F.sum(expr).over(running_window)
        for name, expr in measures.items()
    }
    return sliced_df.join(offsets_df, slice_keys).withColumns(totals).drop(SLICE)


def with_running_aggregate(
    sliced_df: DataFrame,
    order_by: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative ``agg_func`` of ``value_col`` up to and including the current row.

    ``agg_func`` must be able to merge its own partial results, like a maximum or a sketch union.
    ``order_by`` must be unique, and ``SLICE`` must be non-decreasing in that order.
    """
    slice_window = Window.orderBy(SLICE)
    partials_df = sliced_df.groupBy(SLICE).agg(agg_func(value_col).alias(value_col))
    # Prepend a seed row to each slice with the aggregate of all preceding slices.
    seeds_df = partials_df.select(
        lead(SLICE).over(slice_window).alias(SLICE),
        agg_func(value_col).over(slice_window).alias(value_col),
    )
    combined_df = sliced_df.withColumn("_is_own", lit(True)).unionByName(
        seeds_df.dropna(), allowMissingColumns=True
    )
    running_window = Window.partitionBy(SLICE).orderBy(
        asc_nulls_first("_is_own"), order_by
    )
    return (
        combined_df.withColumn(output_col, agg_func(value_col).over(running_window))
        .filter("_is_own")
        .drop(SLICE, "_is_own")
    )


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of a finite, non-null column per group, averaging the middle two for even counts.

    Spark's built-in ``median`` buffers a group's values in a single task. Here a quantile sketch bounds
    the median, values outside the bounds are only counted, and cumulative counts of the distinct values
    within the bounds are computed per slice.
    """
    value = col(value_col)
    # Derive the upper bound from the lower quantile of the negated values, so that the bounds include
    # both middle values even for small groups.
    bounds_df = df.groupBy(*group_by).agg(
        percentile_approx(value, _MEDIAN_LOWER_QUANTILE, _SKETCH_ACCURACY).alias(
            "_low"
        ),
        (-percentile_approx(-value, _MEDIAN_LOWER_QUANTILE, _SKETCH_ACCURACY)).alias(
            "_high"
        ),
    )
    # Clamping to the bounds does not change the middle values.
    clamped = least(greatest(value, col("_low")), col("_high"))
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    slice_id = coalesce(width_bucket(clamped, "_low", "_high", lit(num_slices)), lit(0))
    counts_df = (
        LookupTable(bounds_df, group_by)
        .join_to(df)
        .groupBy(*group_by, clamped.alias("_value"), slice_id.alias(SLICE))
        .count()
    )

    cumulative_df = with_running_totals(
        counts_df, group_by, ["_value"], {"rows": col("count")}
    )
    middle_values_df = cumulative_df.filter(
        "2 * rows_through >= rows_all AND 2 * (rows_through - count) <= rows_all"
    )
    return middle_values_df.groupBy(*group_by).agg(
        (F.min("_value") / 2 + F.max("_value") / 2).alias(output_col)
    )
