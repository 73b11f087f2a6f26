"""Prediction of the latest budget year's amounts from prior years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    least,
    lit,
    log1p,
    make_date,
    month,
    sinh,
    sort_array,
    struct,
    when,
    year,
)

from ledgermill.functions.amounts import is_finite, signed_log
from ledgermill.learning.effects import EffectModel, mean_residual
from ledgermill.operators.keys import group_by_key
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    BUDGET_LINE,
    LEDGER_KEY,
    MONTH,
    PROFIT_CENTER,
    YEAR,
)
from ledgermill.sources.scratch import materialize

# Just below the natural log of the largest double. Caps compound growth to prevent overflow.
_MAX_LOG_VALUE = 709.0


def predict_amounts(ledger_df: DataFrame) -> DataFrame:
    """Return the rows of the ledger's latest year with ``expected_value``, trained on prior years only.

    For a row with history, the prediction is its budget line's latest amount for that calendar month, compounded
    at the growth rate of its account and profit centre. Rates are medians of all year-on-year log changes, so
    they capture steady growth of any size and are robust to entry errors. A row without history falls back to
    its account's typical amount for the month, or zero if the account is also new.
    """
    latest_year = ledger_df.agg(year(F.max(MONTH))).first()[0]
    history_df = materialize(
        _build_amount_histories(ledger_df, latest_year), "histories"
    )

    log_ratio = f"ln(try_divide(later.amount, earlier.amount)) / (later.{YEAR} - earlier.{YEAR})"
    log_ratios = (
        f"zip_with(past, slice(past, 2, size(past)), (later, earlier) -> {log_ratio})"
    )
    rates_df = history_df.selectExpr(
        ACCOUNT, PROFIT_CENTER, f"explode({log_ratios}) AS step"
    ).filter(is_finite("step"))
    growth_model = EffectModel.fit_medians(
        materialize(rates_df, "steps"),
        [(ACCOUNT,), (PROFIT_CENTER,)],
        "step",
        shrinkage=2,
    )
    log_amount = signed_log("latest.amount")
    fallback_model = EffectModel.fit(
        history_df, [(ACCOUNT, "month_no")], mean_residual(log_amount, shrinkage=0.1)
    )

    targets_df = fallback_model.predict(
        growth_model.predict(history_df.dropna(subset=[AMOUNT]), "growth"), "typical"
    )
    log_growth = col("growth") * (lit(latest_year) - col(f"latest.{YEAR}"))
    projected = col("latest.amount") * exp(
        least(log_growth, _MAX_LOG_VALUE - log1p(F.abs("latest.amount")))
    )
    expected = coalesce(projected, sinh("typical"))
    dated_df = targets_df.withColumn(
        MONTH, make_date(lit(latest_year), "month_no", lit(1))
    )
    return dated_df.select(*LEDGER_KEY, AMOUNT, expected.alias("expected_value"))


def _build_amount_histories(ledger_df: DataFrame, latest_year: int | None) -> DataFrame:
    """Return the latest year's amount and prior amounts (latest first) per budget line and calendar month."""
    dated_df = ledger_df.withColumns({YEAR: year(MONTH), "month_no": month(MONTH)})
    is_prior_year = col(YEAR) < lit(latest_year)
    # Ledger keys are unique, so the list has one entry per year.
    prior_amounts = sort_array(
        collect_list(when(is_prior_year, struct(YEAR, col(AMOUNT).alias("amount")))),
        asc=False,
    )
    history_df = group_by_key(dated_df, (*BUDGET_LINE, "month_no")).agg(
        F.max(when(~is_prior_year, col(AMOUNT))).alias(AMOUNT),
        prior_amounts.alias("past"),
    )
    return history_df.selectExpr(
        *BUDGET_LINE, "month_no", AMOUNT, "past", "get(past, 0) AS latest"
    )
