"""Replay of what a series of incremental runs, one after each load, would have accepted.

The runs do not need to be executed. Row counts alone determine which loads share a run, and rows from
a later run always take precedence over earlier ones. So one pass computes per-load statistics, and a
second pass compares each row with the outlier limit of its own run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, when

from ledgermill.operators.joins import LookupTable
from ledgermill.operators.outliers import moments_agg
from ledgermill.operators.running import with_running_aggregate, with_day_slices
from ledgermill.operators.silver import filter_valid_rows
from ledgermill.operators.versions import filter_loaded_after, with_load_numbers
from ledgermill.rules import OUTLIER_STDDEVS
from ledgermill.schema import AMOUNT, INGESTED_AT
from ledgermill.sources.scratch import materialize


def with_run_limits(
    staged: DataFrame, deviations: float = OUTLIER_STDDEVS, mark: datetime | None = None
) -> DataFrame:
    """Return the valid rows with ``run_limit``, the outlier limit of the run that would have processed them.

    A run with a single valid row has no limit. It accepts nothing and does not advance the high-water mark,
    so that row is processed with the next load. If there is no next load, its ``run_limit`` is null. It is
    also null for loads up to ``mark``, the high-water mark from which the first run starts.
    """
    valid_df = filter_valid_rows(staged)
    loads = (
        filter_loaded_after(valid_df, mark)
        .groupBy(INGESTED_AT)
        .agg(moments_agg(F.abs(AMOUNT)).alias("sizes"))
    )
    loads = materialize(loads.select(INGESTED_AT, "sizes.*"), "loads")
    limits = LookupTable(
        _compute_pooled_limits(_assign_runs(loads), deviations), [INGESTED_AT]
    )
    return limits.join_to(valid_df, "left").select(*valid_df.columns, "run_limit")


def _assign_runs(loads: DataFrame) -> DataFrame:
    """Add ``run``, the number of the run's last load. In a series of single-row loads, every other one is deferred."""
    numbered = with_load_numbers(loads).withColumn(
        "full_no", when(col("rows") > 1, col("load_no"))
    )
    forward_filled = with_running_aggregate(
        with_day_slices(numbered, INGESTED_AT),
        INGESTED_AT,
        "full_no",
        F.max,
        "last_full_no",
    )
    return forward_filled.withColumn(
        "run", expr("load_no + (load_no - coalesce(last_full_no, 0)) % 2")
    )


def _compute_pooled_limits(loads: DataFrame, deviations: float) -> DataFrame:
    """Compute each load's ``run_limit`` by pooling the moments of the one or two loads in its run."""
    run_window = Window.partitionBy("run")
    count, mean = col("rows"), col("mean")
    pooled = loads.withColumns(
        {
            "run_rows": F.sum(count).over(run_window),
            "least": F.min(mean).over(run_window),
        }
    )
    # Offset from the smaller mean so that rounding cannot put the pooled mean of equal amounts below them.
    mean_offset = F.sum((mean - col("least")) * count / col("run_rows")).over(
        run_window
    )
    pooled = pooled.filter("run_rows > 1").withColumn(
        "run_mean", col("least") + mean_offset
    )
    sum_squares = F.sum(col("squares") + count * (mean - col("run_mean")) ** 2).over(
        run_window
    )
    limit = col("run_mean") + deviations * sqrt(sum_squares / (col("run_rows") - 1))
    return pooled.select(INGESTED_AT, limit.alias("run_limit"))
