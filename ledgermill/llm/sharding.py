"""Partition ordered groups of rows into contiguous shards, minimizing the size of the largest shard.

Groups occupy consecutive byte ranges. A shard capacity is feasible if greedily filling the shards up to
it fits every group, and a binary search finds the minimum feasible capacity.

A greedy pass only needs the groups that contain its boundaries, so the search starts with no groups
collected and treats unknown ranges as splittable. This gives a lower bound on the capacity. It then
collects a fixed number of groups around each boundary and repeats until all boundaries fall between known
groups and the bound is reached. Driver memory scales with the number of shards, not the number of groups.
"""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from ledgermill.functions.columns import as_column
from ledgermill.llm.columns import pack, unpack
from ledgermill.operators.joins import salted_join
from ledgermill.operators.running import with_running_totals, with_range_slices
from ledgermill.sources.scratch import materialize, materialize_with_metrics


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    size: Column | str,
    group: Column | str,
    id_column: str = "doc_id",
    seed: int = 0
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, replacing any existing ones.

    Rows with the same ``group``, including null, get adjacent slots, ordered by id. Groups are in seeded
    random order, except that those larger than an even share come first and each get a dedicated shard.
    Otherwise they would determine the capacity and leave most shards empty. The remaining groups are
    partitioned at the minimum feasible capacity, and no shard is left empty if there are enough groups.

    A null or negative ``size`` counts as 0. Duplicate rows and null ids get their own slots, and empty
    input returns no rows. All columns are shuffled, so pass a hash instead of a long text.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack(
        df,
        key=xxhash64(lit(seed), as_column(group)),
        id=col(id_column),
        size=greatest(as_column(size).cast("long"), lit(0)),
    )
    packed = materialize(packed, "sized-rows")
    groups = packed.groupBy("key").agg(F.sum("size").alias("size"))
    groups, metrics = materialize_with_metrics(groups, "groups", total=F.sum("size"))
    oversized_keys = _find_oversized_keys(groups, metrics["total"], n_shards)
    dedicated = groups.sparkSession.tvf.posexplode(
        lit(np.array(oversized_keys, np.int64))
    ).toDF("shard", "key")
    shared = _assign_contiguous_shards(
        groups.filter(~col("key").isin(oversized_keys)), n_shards - len(oversized_keys)
    )
    shard_by_key = shared.withColumn(
        "shard", col("shard") + len(oversized_keys)
    ).unionByName(dedicated)

    # Materialize to keep the serial stable. It breaks ties so rows with the same group and id can be range-sliced.
    assigned = salted_join(packed, shard_by_key, ["key"]).withColumn(
        "serial", monotonically_increasing_id()
    )
    assigned = materialize(assigned, "placed-rows")
    sort_keys = ["key", "id", "serial"]
    numbered = with_running_totals(
        with_range_slices(assigned, sort_keys), ["shard"], sort_keys, {"rows": lit(1)}
    )
    return unpack(numbered, {"shard": "shard", "slot": col("rows_through") - 1})


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Multiple tasks may write to one shard. Reading its files in filename order yields rows in slot order.
    """
    range_partitioned = assigned.repartitionByRange("shard", "slot")
    range_partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_minimax_boundaries(
    groups: DataFrame, n_shards: int, probes: int = 256
) -> list[int]:
    """Return each shard's end offset at the minimum feasible capacity.

    ``groups`` must cover consecutive ``[start, end)`` ranges starting at 0.
    Each lookup fetches at most ``2 * probes + 1`` groups per shard.
    """
    n_groups, total_size, max_size = groups.agg(
        F.count("*"), F.max("end"), F.max(col("end") - col("start"))
    ).first()
    if not total_size:
        return [0] * n_shards
    min_capacity = max(-(-total_size // n_shards), max_size)
    probe_offsets = max(total_size // n_groups, 1) * np.arange(-probes, probes + 1)
    known_spans: dict[int, int] = {}
    while True:
        boundaries = _find_feasible_boundaries(
            known_spans,
            total_size,
            n_shards,
            range(min_capacity, min_capacity + max_size + 1),
        )
        unverified = [
            boundary
            for boundary in boundaries
            if boundary < total_size and boundary not in known_spans
        ]
        if not unverified:
            return boundaries
        points = np.unique(np.add.outer(unverified, probe_offsets))
        probed = groups.filter(
            _count_points_before(col("start"), points)
            < _count_points_before(col("end"), points)
        )
        known_spans.update(probed.select("start", "end").collect())


def _find_feasible_boundaries(
    known_spans: dict[int, int], total_size: int, n_shards: int, capacities: range
) -> list[int]:
    """Return greedy boundaries for the first feasible capacity, treating only ``known_spans`` as unsplittable."""
    starts = sorted(known_spans)

    def split_greedily(capacity: int) -> list[int]:
        boundaries = [0]
        for _ in range(n_shards):
            boundary = min(boundaries[-1] + capacity, total_size)
            index = bisect_right(starts, boundary) - 1
            boundaries.append(
                starts[index]
                if index >= 0 and boundary < known_spans[starts[index]]
                else boundary
            )
        return boundaries[1:]

    return split_greedily(
        capacities[
            bisect_left(
                capacities,
                total_size,
                key=lambda capacity: split_greedily(capacity)[-1],
            )
        ]
    )


def _find_oversized_keys(
    groups: DataFrame, total_size: int, n_shards: int
) -> list[int]:
    """Return group keys, largest first, while each group exceeds the remaining size per remaining shard."""
    keys = []
    for group in groups.orderBy(desc("size"), "key").take(n_shards - 1):
        if group["size"] * (n_shards - len(keys)) <= total_size:
            break
        keys.append(group["key"])
        total_size -= group["size"]
    return keys


def _assign_contiguous_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign groups to contiguous shards in key order and return ``key, shard``."""
    weights = {"bytes": col("size"), "groups": lit(1)}
    spans = with_running_totals(
        with_range_slices(groups, ["key"]), [], ["key"], weights
    ).selectExpr(
        "key",
        "bytes_through - size AS start",
        "bytes_through AS end",
        "groups_through - 1 AS rank",
    )
    spans, metrics = materialize_with_metrics(spans, "group-spans")
    boundaries = find_minimax_boundaries(spans, n_shards)
    greedy_shard = _count_points_before(
        col("start") + 1,
        np.array([end for end in boundaries if end < boundaries[-1]], np.int64),
    )
    # Greedy packing may leave trailing shards empty, so move one of the last groups into each.
    min_shard = col("rank") - max(metrics["rows"] - n_shards, 0)
    return spans.select(
        "key", greatest(greedy_shard, min_shard).cast("int").alias("shard")
    )


def _count_points_before(position: Column, points: np.ndarray) -> Column:
    """Count the values in the sorted array ``points`` that are less than ``position``."""

    @arrow_udf("long")
    def count(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, positions.to_numpy()))

    return count(position)
