"""Iterative outlier removal (sigma clipping), since an extreme amount can mask smaller outliers.

Only the largest amounts can be removed, so bronze is not rescanned on every iteration. One pass aggregates
absolute amounts into power-of-two buckets, another materializes the upper tail, and iterations read only that tail.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, size

from ledgermill.operators.outliers import Moments, moments_agg
from ledgermill.operators.silver import filter_valid_rows
from ledgermill.rules import OUTLIER_STDDEVS
from ledgermill.schema import AMOUNT
from ledgermill.sources.scratch import materialize

# Minimum fraction of rows moved to the tail at a time, so that subsequent thresholds need no extra scan.
_TAIL_FRACTION = 0.02

_REPORT_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "rows_in": pa.int64(),
        "avg_abs_value": pa.float64(),
        "outlier_limit": pa.float64(),
        "rows_removed": pa.int64(),
    }
)


class ClippingResult(NamedTuple):
    """A report with one row per clipping iteration, and the removed rows with their ``round_no``."""

    report: DataFrame
    removed: DataFrame


class _MagnitudeBucket(NamedTuple):
    largest: float
    moments: Moments


class _MagnitudeDistribution:
    """Distribution of absolute amounts: materialized rows for the upper ``tail``, per-bucket moments for the rest."""

    def __init__(self, rows: DataFrame) -> None:
        abs_amount = F.abs(AMOUNT)
        # Doubles span about two thousand powers of two, which bounds the number of rows collected.
        buckets = (
            rows.groupBy(floor(log2(abs_amount)))
            .agg(F.max(abs_amount), moments_agg(abs_amount))
            .collect()
        )
        self._bands = sorted(
            _MagnitudeBucket(max_abs, Moments(*moments))
            for _, max_abs, moments in buckets
        )
        self._rows = rows
        self.tail = rows.limit(0)

    def summarised(self) -> Moments:
        """Return the combined moments of all absolute amounts outside the tail."""
        return sum((bucket.moments for bucket in self._bands), Moments())

    def up_to(self, threshold: float) -> Moments:
        """Return exact moments of absolute amounts up to ``threshold``, extending the tail to all rows above it."""
        if self._bands and self._bands[-1].largest > threshold:
            self._extend_tail(threshold)
        tail_moments = (
            self.tail.filter(F.abs(AMOUNT) <= threshold)
            .agg(moments_agg(F.abs(AMOUNT)))
            .first()[0]
        )
        return self.summarised() + Moments(*tail_moments)

    def _extend_tail(self, threshold: float) -> None:
        rows_needed = _TAIL_FRACTION * self.summarised().rows
        while self._bands and (self._bands[-1].largest > threshold or rows_needed > 0):
            rows_needed -= self._bands.pop().moments.rows
        lower_bound = self._bands[-1].largest if self._bands else -1
        self.tail = materialize(
            self._rows.filter(F.abs(AMOUNT) > lower_bound), "largest"
        )


def clip_outliers(
    staged: DataFrame, num_stddevs: float = OUTLIER_STDDEVS
) -> ClippingResult:
    """Iteratively remove outliers from the valid rows, recomputing the threshold until no outliers remain."""
    distribution = _MagnitudeDistribution(filter_valid_rows(staged))
    moments = distribution.summarised()
    thresholds = [math.inf]
    report_rows = []
    while True:
        threshold = moments.limit(num_stddevs)
        inlier_moments = (
            distribution.up_to(threshold)
            if threshold is not None and threshold < thresholds[-1]
            else moments
        )
        mean = moments.mean if moments.rows else None
        report_rows.append(
            (
                len(report_rows) + 1,
                moments.rows,
                mean,
                threshold,
                moments.rows - inlier_moments.rows,
            )
        )
        if inlier_moments.rows == moments.rows:
            break
        moments = inlier_moments
        thresholds.append(threshold)

    # Thresholds decrease, so a row was removed in the iteration after the last one it passed.
    round_no = size(
        F.filter(
            lit(thresholds), lambda round_threshold: F.abs(AMOUNT) <= round_threshold
        )
    )
    return ClippingResult(
        report=staged.sparkSession.createDataFrame(
            pa.table(list(zip(*report_rows)), schema=_REPORT_SCHEMA)
        ),
        removed=distribution.tail.filter(F.abs(AMOUNT) > thresholds[-1]).withColumn(
            "round_no", round_no
        ),
    )
