"""Additive models over categorical codes: a prediction sums one learned effect per term (group of columns).

Terms are fitted sequentially, each on the residuals of the previous ones, and effects are shrunk towards
zero for small groups. Each term takes one aggregation and is stored as a table, so a model can have as
many parameters as the ledger has codes. Unseen codes have an effect of zero.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    rint,
)

from ledgermill.operators.joins import LookupTable
from ledgermill.operators.running import compute_exact_medians

# Builds the aggregate expression for a group's effect, given the prediction from the previously fitted terms.
EffectEstimator = Callable[[Column], Column]

_QUANTIZATION_SCALE = 2.0**16


def steady_sum(value: Column) -> Column:
    """Sum values quantized to binary fixed point. The sum is exact, so refitting is deterministic."""
    return F.sum(rint(value * _QUANTIZATION_SCALE)) / _QUANTIZATION_SCALE


def mean_residual(target: Column, shrinkage: float) -> EffectEstimator:
    """Return a least-squares estimator: the group's mean residual, with ``shrinkage`` extra zero residuals."""
    return lambda prediction: steady_sum(target - prediction) / (
        count(target) + shrinkage
    )


def log_odds_residual(event: Column, shrinkage: float) -> EffectEstimator:
    """Return a logistic estimator: observed minus expected log odds, both smoothed by ``shrinkage`` pseudocounts."""

    def log_odds(event_count: Column) -> Column:
        return log((event_count + shrinkage) / (count("*") - event_count + shrinkage))

    return lambda prediction: log_odds(count_if(event)) - log_odds(
        steady_sum(sigmoid(prediction))
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class EffectModel:
    """A fitted additive model, stored as one lookup table per term with an ``_effect`` for each group."""

    effects: tuple[LookupTable, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, terms: Sequence[Sequence[str]], estimator: EffectEstimator
    ) -> "EffectModel":
        model = cls()
        for term in terms:
            effects_df = (
                model.predict(df, "_so_far")
                .groupBy(*term)
                .agg(estimator(col("_so_far")).alias("_effect"))
            )
            model = cls((*model.effects, LookupTable(effects_df, term)))
        return model

    @classmethod
    def fit_medians(
        cls, df: DataFrame, terms: Sequence[Sequence[str]], target: str, shrinkage: int
    ) -> "EffectModel":
        """Fit a robust model from each group's median residual, with ``shrinkage`` extra zero residuals."""
        model = cls()
        for term in terms:
            residuals_df = model.predict(df, "_so_far").selectExpr(
                *term, f"{target} - _so_far AS _residual"
            )
            zeros_df = (
                df.select(*term)
                .distinct()
                .select("*", explode(array_repeat(lit(0.0), shrinkage)))
            )
            medians_df = compute_exact_medians(
                residuals_df.union(zeros_df), term, "_residual", "_effect"
            )
            model = cls((*model.effects, LookupTable(medians_df, term)))
        return model

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column`` with the sum of each row's effects."""
        scored_df = df.withColumn(output_column, lit(0.0))
        for effect in self.effects:
            joined_df = effect.join_to(scored_df, "left")
            scored_df = joined_df.withColumn(
                output_column, expr(f"{output_column} + coalesce(_effect, 0)")
            ).drop("_effect")
        return scored_df
