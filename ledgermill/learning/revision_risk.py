"""Estimation of the probability that a budget amount is revised in its next load."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, ceil, coalesce, col, greatest, lag, least, lit

from ledgermill.functions.dates import month_index, utc_date
from ledgermill.learning.effects import EffectModel, log_odds_residual, sigmoid
from ledgermill.operators.keys import key_window
from ledgermill.operators.silver import filter_valid_rows
from ledgermill.operators.versions import deduplicate_per_load
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    AUDIT,
    LEDGER_KEY,
    INGESTED_AT,
    MONTH,
    PHASE,
    PROFIT_CENTER,
)
from ledgermill.sources.scratch import materialize

_FEATURE_GROUPS = (
    ("month_state", "was_zero", "track_record"),
    (AUDIT, PHASE),
    (ACCOUNT,),
    (PROFIT_CENTER,),
)
_SHRINKAGE = 10.0


def build_revision_features(staged_df: DataFrame) -> DataFrame:
    """Build one example per key and load, excluding the key's first load, with features and a ``revised`` label.

    ``month_state`` distinguishes closed months, last month and open months. ``was_zero`` flags a previous
    amount of zero. ``track_record`` is the revision rate of the key's earlier examples, bucketed into
    thirds, or -1 if there are none. No feature uses the current amount, which would leak the label.
    """
    load_window = key_window().orderBy(INGESTED_AT)
    prior_loads_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    months_ahead = month_index(MONTH) - month_index(utc_date(INGESTED_AT))
    return (
        deduplicate_per_load(filter_valid_rows(staged_df))
        .withColumn("previous", lag(AMOUNT).over(load_window))
        .dropna(subset=["previous"])
        .withColumn("revised", col(AMOUNT) != col("previous"))
        .select(
            *LEDGER_KEY,
            INGESTED_AT,
            "revised",
            greatest(least(months_ahead, lit(0)), lit(-2)).alias("month_state"),
            (col("previous") == 0).alias("was_zero"),
            coalesce(
                ceil(avg(col("revised").cast("int")).over(prior_loads_window) * 3),
                lit(-1),
            ).alias("track_record"),
        )
    )


def score_revision_risk(staged_df: DataFrame, train_before: datetime) -> DataFrame:
    """Train on examples ingested before ``train_before`` and predict the revision ``risk`` of the rest."""
    features_df = materialize(build_revision_features(staged_df), "cases")
    is_training = col(INGESTED_AT) < lit(train_before)
    model = EffectModel.fit(
        features_df.filter(is_training),
        _FEATURE_GROUPS,
        log_odds_residual(col("revised"), _SHRINKAGE),
    )
    scored_df = model.predict(features_df.filter(~is_training), "log_odds")
    return scored_df.select(
        *LEDGER_KEY, INGESTED_AT, "revised", sigmoid(col("log_odds")).alias("risk")
    )
