"""Fingerprints for comparing groups of rows as multisets without collecting them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit, struct, when, xxhash64


def multiset_fingerprint(columns: Sequence[str], among: Column | None = None) -> Column:
    """Return an order-independent aggregate that is equal for groups with the same rows and multiplicities.

    The fingerprint is a row count (``rows``) plus two sums of 64-bit row hashes with different seeds.
    Sums support partial aggregation, so a group of any size shuffles only a few bytes per task. Rows
    for which ``among`` is false are excluded.
    """
    among = lit(True) if among is None else among
    # xxhash64 skips nulls, so add flags that record which columns are null.
    hash_inputs = [*columns, *[isnull(name) for name in columns]]
    hashes = [
        when(among, xxhash64(lit(seed), *hash_inputs)).cast("decimal(20, 0)")
        for seed in (1, 2)
    ]
    return struct(count_if(among).alias("rows"), *map(F.sum, hashes))
