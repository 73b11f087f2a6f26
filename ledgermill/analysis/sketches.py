"""Estimates from mergeable sketches, for sizing and planning without deduplicating bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from ledgermill.analysis.codes import count_codes
from ledgermill.functions.amounts import is_finite
from ledgermill.operators.running import with_running_aggregate, with_day_slices
from ledgermill.operators.staging import has_complete_key
from ledgermill.operators.versions import high_water_mark, filter_loaded_after
from ledgermill.schema import LEDGER_KEY, INGESTED_AT
from ledgermill.sources.tables import AppendTable

KEY_SKETCH_SCHEMA = f"{INGESTED_AT} timestamp, nb_lignes bigint, sketch binary"

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000

# 2^14 HyperLogLog registers: at most 16 kB per load, and a standard error of 0.8%.
_KEY_SKETCH_BITS = 14


def estimate_amount_quantiles(
    bronze: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return approximate quantiles of each company's finite absolute amounts, without interpolation."""
    probabilities = [level / 1000 for level in per_mille]
    company_quantiles = (
        bronze.filter(isnotnull("raw_company") & is_finite("raw_value"))
        .groupBy("raw_company")
        .agg(
            count("*").alias("nb_lignes"),
            percentile_approx(
                F.abs("raw_value"), probabilities, _QUANTILE_ACCURACY
            ).alias("sizes"),
        )
    )
    quantile_cols = explode(map_from_arrays(lit(list(per_mille)), "sizes")).alias(
        "per_mille", "abs_value"
    )
    return company_quantiles.select("*", quantile_cols).select(
        "raw_company", "per_mille", "nb_lignes", "abs_value"
    )


def sketch_new_loads(staged: DataFrame, sketch_table: AppendTable) -> DataFrame:
    """Append an HLL sketch of the complete keys of each load past the high-water mark, and return all sketches."""
    key_hash = when(has_complete_key(), xxhash64(*LEDGER_KEY)).alias("key_hash")
    new_loads = filter_loaded_after(
        staged, high_water_mark(sketch_table.recover().read())
    ).select(INGESTED_AT, key_hash)
    sketch_table.append(
        new_loads.groupBy(INGESTED_AT).agg(
            count("key_hash").alias("nb_lignes"),
            hll_sketch_agg("key_hash", _KEY_SKETCH_BITS).alias("sketch"),
        )
    )
    return sketch_table.read()


def estimate_key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct key counts. Expects one input row per load."""
    return with_running_aggregate(
        with_day_slices(sketches, INGESTED_AT),
        INGESTED_AT,
        "sketch",
        hll_union_agg,
        "so_far",
    ).select(
        INGESTED_AT,
        "nb_lignes",
        hll_sketch_estimate("sketch").alias("load_keys"),
        hll_sketch_estimate("so_far").alias("cumulative_keys"),
    )


def find_frequent_codes(
    bronze: DataFrame,
    columns: Sequence[str] = (
        "raw_company",
        "raw_account",
        "raw_entity_org",
        "raw_profit_center",
    ),
    min_percent: float = 1,
) -> DataFrame:
    """Find hot keys: the codes in these columns that appear in at least ``min_percent`` of all rows.

    The counts are exact. Each task shuffles only one partial count per code, and a heavy-hitter sketch
    would need a second scan to produce counts.
    """
    counts = count_codes(bronze, columns).dropna(subset=["code"])
    frequent = counts.filter(
        col("count") * 100 >= bronze.agg(count("*")).scalar() * min_percent
    )
    return frequent.withColumnRenamed("count", "estimated_rows")
