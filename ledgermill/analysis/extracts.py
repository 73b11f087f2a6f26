"""Ledger extracts for external consumers: an audit sample and a masked copy."""

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat,
    conv,
    sha2,
    substring,
    when,
    xxhash64,
)

from ledgermill.operators.running import with_running_totals, with_range_slices
from ledgermill.schema import AMOUNT, COMPANY, LEDGER_KEY, PERIOD_TYPE


def sample_monetary_units(ledger: DataFrame, num_draws: int = 25) -> DataFrame:
    """Sample each company's rows in proportion to absolute amount, with the number of ``hits`` per row.

    Absolute amounts are rounded up and accumulated in key order. The company total is split into
    ``num_draws`` equal sampling intervals, and the row at each midpoint is selected. Integer
    arithmetic lets an auditor reproduce the sample exactly.
    """
    order_columns = [name for name in LEDGER_KEY if name != COMPANY]
    abs_amount = F.abs(AMOUNT)
    units = ceil(abs_amount)
    if (ledger.agg(F.sum(abs_amount + 1)).first()[0] or 0) * (
        2 * num_draws + 1
    ) > 2.0**62:
        # Use decimals to avoid overflow. ``ceil`` saturates at the max bigint, but doubles that large are already integers.
        units = when(abs_amount < 1e18, units.cast("decimal(38, 0)")).otherwise(
            abs_amount.cast("decimal(38, 0)")
        )
    nonzero_rows = ledger.filter(col(AMOUNT) != 0).select(*LEDGER_KEY, AMOUNT)
    running_totals = with_running_totals(
        with_range_slices(nonzero_rows, [COMPANY, *order_columns]),
        [COMPANY],
        order_columns,
        {"units": units},
    )

    def count_draws_up_to(position: Column) -> Column:
        return call_function(
            "div", position * (2 * num_draws) + col("units_all"), col("units_all") * 2
        )

    cumulative_units = col("units_through")
    hits = (
        count_draws_up_to(cumulative_units)
        - count_draws_up_to(cumulative_units - units)
    ).cast("int")
    return running_totals.select(*nonzero_rows.columns, hits.alias("hits")).filter(
        "hits > 0"
    )


def mask_amounts(
    ledger: DataFrame, secret: str, noise_fraction: float = 0.05
) -> DataFrame:
    """Return ledger keys with ``masked_value``, the amount perturbed by up to ``noise_fraction`` in either direction.

    The noise factor is derived from a SHA-256 of the secret and the key hash. It is deterministic, so
    averaging several extracts reveals nothing, and known amounts reveal nothing about the others.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    masking_key = hmac.new(secret.encode(), b"ledger amounts", "sha256").hexdigest()[
        :32
    ]
    # Literals appear in logged query plans, so pass the key in a single-row table instead.
    key_table = ledger.sparkSession.createDataFrame(
        pa.table({"masking_key": [masking_key]})
    )
    hash_input = concat(key_table.scalar(), xxhash64(*LEDGER_KEY).cast("string"))
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 12), 16, 10).cast("bigint") / 16**12
    )
    factor = (uniform * 2 - 1) * noise_fraction + 1
    return ledger.select(
        *LEDGER_KEY, PERIOD_TYPE, (col(AMOUNT) * factor).alias("masked_value")
    )
