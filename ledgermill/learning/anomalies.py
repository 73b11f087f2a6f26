"""Anomaly scoring for ledger rows, using four components that a financial controller can verify.

Each component measures a deviation, which is converted to a rarity score: the negative log10 of the
fraction of rows that deviate at least as much. Rarity scores can be summed without weights (Li et al.,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions", 2022).
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    element_at,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log,
    month,
    year,
)

from ledgermill.functions.amounts import signed_log
from ledgermill.functions.dates import pivot_by_month
from ledgermill.learning.effects import EffectModel, mean_residual
from ledgermill.operators.joins import LookupTable
from ledgermill.operators.keys import KEY_HASH, with_key_hash
from ledgermill.operators.silver import filter_valid_rows
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    AUDIT,
    BUDGET_LINE,
    BUSINESS_AREA,
    COMPANY,
    LEDGER_KEY,
    MONTH,
    PHASE,
    PROFIT_CENTER,
    YEAR,
)
from ledgermill.sources.scratch import materialize

SCORE_COMPONENTS = ("codes", "amount", "season", "revision")

# Deviations are natural logs, binned at a width of 0.05. The range of a double limits this to about 60,000 bins.
_BINS_PER_UNIT = 20

_BOUNDS = {"lowest": F.min, "highest": F.max}


def score_anomalies(ledger_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return each ledger row with its component scores, their sum ``anomaly_score``, and the ``main_reason``.

    A component score of 3 corresponds to one row in a thousand.

    * ``codes``: the profit centre is rarely booked under this company, area, phase and origin;
    * ``amount``: the magnitude is far from the prediction for its account, month and profit centre;
    * ``season``: the month is an outlier within its budget line's year, after the account's usual phasing;
    * ``revision``: bronze contains a very different amount for this key.
    """
    deviations_df = materialize(_compute_deviations(ledger_df, staged_df), "deviations")
    bins_df = deviations_df.unpivot([], list(SCORE_COMPONENTS), "respect", "step")
    histograms = {component: {0: 0} for component in SCORE_COMPONENTS}
    for component, bin_index, row_count in (
        bins_df.groupBy("respect", "step").count().collect()
    ):
        histograms[component][bin_index] = row_count

    scores = {
        f"{name}_score": get(_rarity_scores(histograms[name]), name)
        for name in SCORE_COMPONENTS
    }
    top_score = greatest(
        *[
            expr(f"struct({name}_score AS score, '{name}' AS name)")
            for name in SCORE_COMPONENTS
        ]
    )
    return deviations_df.withColumns(scores).select(
        *LEDGER_KEY,
        AMOUNT,
        *scores,
        expr(" + ".join(scores)).alias("anomaly_score"),
        top_score["name"].alias("main_reason"),
    )


def _rarity_scores(histogram: dict[int, int]) -> Column:
    counts = np.bincount(list(histogram), list(histogram.values()))
    tail_counts = np.maximum(counts[::-1].cumsum()[::-1], 1)
    return from_json(
        lit(str(np.log10(tail_counts[0] / tail_counts).tolist())), "array<double>"
    )


def _with_line_year_hash(df: DataFrame) -> DataFrame:
    return with_key_hash(df.withColumn(YEAR, year(MONTH)), (*BUDGET_LINE, YEAR))


def _compute_deviations(ledger_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    # log(0) is null, as intended: a zero marks an empty month and carries no signal about magnitude or seasonality.
    df = ledger_df.select(
        *LEDGER_KEY,
        AMOUNT,
        month(MONTH).alias("month_no"),
        log(F.abs(AMOUNT)).alias("log_size"),
    )
    size_model = EffectModel.fit(
        df,
        [(ACCOUNT, "month_no"), (PROFIT_CENTER,)],
        mean_residual(col("log_size"), shrinkage=0.01),
    )

    code_key = [PROFIT_CENTER, COMPANY, BUSINESS_AREA, PHASE, AUDIT]
    center_counts_df = ledger_df.groupBy(PROFIT_CENTER).agg(
        count("*").alias("center_rows")
    )
    code_counts = LookupTable(
        ledger_df.groupBy(*code_key).count().join(center_counts_df, PROFIT_CENTER),
        code_key,
    )

    # Join per budget line and year so that the window can reuse the join's shuffle of the ledger.
    line_year_key = [KEY_HASH, *BUDGET_LINE, YEAR]
    amount_bounds_df = (
        _with_line_year_hash(filter_valid_rows(staged_df))
        .groupBy(*line_year_key)
        .agg(
            *[
                array(*pivot_by_month(agg_func, col(AMOUNT))).alias(name)
                for name, agg_func in _BOUNDS.items()
            ]
        )
    )
    enriched_df = code_counts.join_to(size_model.predict(df, "usual_log_size"))
    joined_df = _with_line_year_hash(enriched_df).join(
        amount_bounds_df, line_year_key, "left"
    )

    residual = expr("log_size - usual_log_size")
    revisions = [
        F.abs(signed_log(element_at(name, col("month_no"))) - signed_log(AMOUNT))
        for name in _BOUNDS
    ]
    deviations = {
        "codes": expr("ln(center_rows / count)"),
        "amount": F.abs(residual),
        "season": F.abs(
            residual - avg(residual).over(Window.partitionBy(*line_year_key))
        ),
        "revision": greatest(*revisions),
    }
    bin_columns = [
        floor(coalesce(deviation, lit(0.0)) * _BINS_PER_UNIT).cast("int").alias(name)
        for name, deviation in deviations.items()
    ]
    return joined_df.select(*LEDGER_KEY, AMOUNT, *bin_columns)
