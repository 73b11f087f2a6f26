"""Arithmetic on amounts, which are doubles that usually have up to three decimal places."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    call_function,
    isnotnull,
    rint,
    signum,
    try_divide,
    when,
)

from ledgermill.functions.columns import as_column

# Below this magnitude, an amount scaled to thousandths is an integer that a double represents exactly.
_EXACT_AMOUNT_LIMIT = 1e12


def is_finite(amount: Column | str) -> Column:
    """Return true unless the amount is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return isnotnull(amount) & (F.abs(amount) < math.inf)


def total(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts without order-dependent floating-point error.

    Ranks, ties and zero checks all compare sums, and the last digits of a plain sum of doubles vary
    with task completion order. Integer thousandths are therefore summed separately from the
    remainder, which is zero for ordinary amounts. The result is the double nearest to the exact
    total while that stays under nine trillion, and a plain double sum beyond. Unlike a cast to
    decimal, this neither overflows nor drops digits.
    """
    amount = as_column(amount)
    thousandths = when(
        F.abs(amount) < _EXACT_AMOUNT_LIMIT, rint(amount * 1000)
    ).otherwise(0.0)
    scaled_sum = F.sum(thousandths)
    remainder = F.sum(amount - thousandths / 1000)
    if window is not None:
        scaled_sum = scaled_sum.over(window)
        remainder = remainder.over(window)
    return scaled_sum / 1000 + remainder


def total_where(condition: Column, amount: Column | str) -> Column:
    """Return the ``total`` of the rows that match the condition, or zero if none match."""
    return total(when(condition, as_column(amount)).otherwise(0.0))


def signed_log(amount: Column | str) -> Column:
    """Return the inverse hyperbolic sine, a log-like transform that preserves signs and zeros.

    Spark's built-in ``asinh`` loses all precision on large negative amounts and returns negative infinity.
    """
    return signum(amount) * asinh(F.abs(amount))


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the change relative to ``abs(previous)``, or null if ``previous`` is null or zero."""
    return try_divide(as_column(current) - as_column(previous), F.abs(previous))


def percentage(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the ratio of two counts as a percentage, or null if ``denominator`` is zero.

    Rounds half away from zero using integer division, so floating-point error cannot affect ties.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**decimals
    scaled_percent = call_function(
        "div", F.abs(numerator) * (200 * scale) + denominator, denominator * 2
    )
    return when(denominator != 0, signum(numerator) * scaled_percent / scale)
