"""K-means clustering of budget lines by phasing, the distribution of their amount over the year.

Spark ML's k-means initialization depends on how rows are partitioned, so its results change with the size
of the Spark cluster. This implementation samples each initial centroid from all profiles by hash, weighted
as in k-means++, and then runs Lloyd's iterations over all profiles as plain aggregations.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    sqrt,
    xxhash64,
    year,
)

from ledgermill.functions.columns import pushdown_barrier
from ledgermill.functions.dates import MONTH_COLUMNS, pivot_by_month
from ledgermill.learning.effects import steady_sum
from ledgermill.schema import AMOUNT, BUDGET_LINE, MONTH, YEAR
from ledgermill.sources.scratch import materialize

_SHARE_COLUMNS = tuple(MONTH_COLUMNS.values())

# Squared distances: the rounding tolerance within which a profile equals a centroid, and the maximum possible.
_SAME_PROFILE, _FARTHEST = 1e-18, 2.0
_SAMPLES_PER_CENTROID = 5
# Squared distances are small, so scale them up before steady_sum quantizes them.
_GRID_REFINEMENT = 256

# Stop iterating once at most this fraction of the profiles would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002


def build_phasing_profiles(ledger_df: DataFrame) -> DataFrame:
    """Return each complete, non-zero year of a budget line as twelve monthly shares of its absolute total."""
    pivoted_df = ledger_df.groupBy(*BUDGET_LINE, year(MONTH).alias(YEAR)).agg(
        *pivot_by_month(F.max, F.abs(AMOUNT))
    )
    complete_df = pivoted_df.withColumn(
        "whole", expr(" + ".join(_SHARE_COLUMNS))
    ).filter("whole > 0")
    return complete_df.selectExpr(
        *BUDGET_LINE, YEAR, *[f"{name} / whole AS {name}" for name in _SHARE_COLUMNS]
    )


def cluster_phasing(ledger_df: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each profile's ``cluster_id`` and its ``distance`` to that cluster's centroid."""
    profiles_df = materialize(build_phasing_profiles(ledger_df), "profiles")
    seeds = count()
    previous_centroids = centroids = _sample_centroids(
        profiles_df, np.empty((0, len(_SHARE_COLUMNS))), num_clusters, seeds
    )
    while True:
        means, reassigned_fraction = _lloyd_step(
            profiles_df, centroids, previous_centroids
        )
        if len(means) < len(centroids):
            previous_centroids = centroids = _sample_centroids(
                profiles_df, means, num_clusters, seeds
            )
        elif (
            previous_centroids is centroids
            or reassigned_fraction > _CONVERGENCE_TOLERANCE
        ):
            previous_centroids, centroids = centroids, means
        else:
            break

    assigned_df = profiles_df.withColumn(
        "cluster_id", _nearest_centroid(previous_centroids)
    )
    distance = sqrt(get(_squared_distances(centroids), "cluster_id"))
    return assigned_df.select(
        *BUDGET_LINE, YEAR, "cluster_id", distance.alias("distance")
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    sums = [
        " + ".join(
            f"pow({name} - {share!r}d, 2)" for name, share in zip(_SHARE_COLUMNS, c)
        )
        for c in centroids.tolist()
    ]
    return expr(f"array({', '.join(sums)})").cast("array<double>")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _lloyd_step(
    profiles_df: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the non-empty clusters' means and the fraction of profiles reassigned since ``previous_centroids``."""
    assigned_df = profiles_df.withColumns(
        {
            "cluster_id": _nearest_centroid(centroids),
            "was": _nearest_centroid(previous_centroids),
        }
    )
    summary_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("rows"),
        count_if(expr("cluster_id <> was")).alias("moved"),
        array(*map(avg, _SHARE_COLUMNS)).alias("mean"),
    )
    clusters = sorted(summary_df.collect())
    # Round off the last digits, which depend on task completion order.
    means = np.round([cluster.mean for cluster in clusters], 12)
    return means, sum(cluster.moved for cluster in clusters) / max(
        sum(cluster.rows for cluster in clusters), 1
    )


def _sample_centroids(
    profiles_df: DataFrame,
    centroids: np.ndarray,
    num_clusters: int,
    seeds: Iterator[int],
) -> np.ndarray:
    """Extend ``centroids`` with profiles sampled in proportion to their squared distance from the nearest centroid.

    Each sample gives every profile a hash-derived exponential variate divided by its weight, and takes the
    minimum. Of several such candidates, the one that minimizes the total squared distance is added. Fewer
    than ``num_clusters`` centroids are returned only if no distinct profiles remain.
    """

    def sample_candidate(seed: int) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), *BUDGET_LINE, YEAR), 12) + 0.5
        ) / 2.0**52
        return min_by(array(*_SHARE_COLUMNS), -log(uniform) / col("weight"))

    while len(centroids) < num_clusters:
        weight = (
            array_min(_squared_distances(centroids))
            if len(centroids)
            else lit(_FARTHEST)
        )
        weighted_df = profiles_df.select(
            "*", pushdown_barrier(weight.alias("weight"))
        ).filter(col("weight") > _SAME_PROFILE)
        candidates = weighted_df.agg(
            *map(sample_candidate, islice(seeds, _SAMPLES_PER_CENTROID))
        ).first()
        if candidates[0] is None:
            break
        min_distances = [
            least("weight", get("to_winners", i)) * _GRID_REFINEMENT
            for i in range(len(candidates))
        ]
        costs_df = weighted_df.withColumn(
            "to_winners", _squared_distances(np.array(candidates))
        ).agg(*map(steady_sum, min_distances))
        centroids = np.vstack([centroids, candidates[int(np.argmin(costs_df.first()))]])
    return centroids
