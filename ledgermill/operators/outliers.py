"""Outlier detection: flag absolute amounts more than a given number of standard deviations above their mean.

The limit is passed as a scalar subquery or a literal, so applying it needs no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    lit,
    stddev_samp,
    struct,
    var_pop,
)

from ledgermill.functions.amounts import is_finite
from ledgermill.rules import OUTLIER_STDDEVS
from ledgermill.schema import AMOUNT


def _mean(abs_amount: Column) -> Column:
    # Floating-point rounding can put the mean of equal values just below them, making them all outliers.
    return greatest(avg(abs_amount), F.min(abs_amount))


def limit_agg(abs_amount: Column, deviations: float = OUTLIER_STDDEVS) -> Column:
    """Aggregate to the mean plus ``deviations`` sample standard deviations, or null for fewer than two values."""
    return _mean(abs_amount) + stddev_samp(abs_amount) * deviations


def _aggregate_limit(df: DataFrame, deviations: float) -> DataFrame:
    # A single NaN or infinity would make the limit NaN and disable the rule.
    return df.filter(is_finite(AMOUNT)).agg(limit_agg(F.abs(AMOUNT), deviations))


def outlier_limit(df: DataFrame, deviations: float = OUTLIER_STDDEVS) -> Column:
    """Return the outlier limit of the finite amounts in ``df`` as a lazily evaluated scalar subquery."""
    return _aggregate_limit(df, deviations).scalar()


def collect_limit(df: DataFrame, deviations: float = OUTLIER_STDDEVS) -> float | None:
    """Compute the outlier limit eagerly, for jobs that apply it in more than one action."""
    return _aggregate_limit(df, deviations).first()[0]


def is_within_limit(limit: Column) -> Column:
    """Check whether the absolute amount is at most ``limit``. No amount passes if the limit is null."""
    return F.abs(AMOUNT) <= limit


def exceeds_limit(limit: Column) -> Column:
    """Check whether the absolute amount is finite and above ``limit``. False if either is null."""
    return coalesce(is_finite(AMOUNT) & (F.abs(AMOUNT) > limit), lit(False))


@dataclass(frozen=True)
class Moments:
    """Count, mean and sum of squared deviations of absolute amounts. Merge two instances with ``+``."""

    rows: int = 0
    mean: float = 0.0
    squares: float = 0.0

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.rows and other.rows):
            return self if self.rows else other
        count = self.rows + other.rows
        delta = other.mean - self.mean
        between_squares = delta * delta * self.rows * other.rows / count
        return Moments(
            count,
            self.mean + delta * other.rows / count,
            self.squares + other.squares + between_squares,
        )

    def limit(self, deviations: float = OUTLIER_STDDEVS) -> float | None:
        """Return the outlier limit, or ``None`` for fewer than two values."""
        return (
            self.mean + deviations * math.sqrt(self.squares / (self.rows - 1))
            if self.rows > 1
            else None
        )


def moments_agg(abs_amount: Column) -> Column:
    """Aggregate the non-null values of ``abs_amount`` into a struct with the fields of ``Moments``."""
    count, zero = F.count(abs_amount), lit(0.0)
    mean = coalesce(_mean(abs_amount), zero)
    sum_squares = coalesce(var_pop(abs_amount) * count, zero)
    return struct(count.alias("rows"), mean.alias("mean"), sum_squares.alias("squares"))
