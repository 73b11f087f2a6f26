"""Rows for the reject archive: records that fail the cleaning rules, with all their rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    isnotnull,
    isnull,
    when,
)

from ledgermill.functions.amounts import is_finite
from ledgermill.operators.outliers import exceeds_limit, outlier_limit
from ledgermill.operators.staging import has_complete_key
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    AUDIT,
    BUSINESS_AREA,
    COMPANY,
    COST_CENTER,
    MONTH,
    PHASE,
    PROFIT_CENTER,
)

# Labels shown to the producers of the exports, in the order they are listed on a rejected row.
MISSING_KEY_LABELS = {
    MONTH: "monthStartDate manquant/format invalide",
    COST_CENTER: "costCenterKey manquant",
    PROFIT_CENTER: "profitCenterKey manquant",
    BUSINESS_AREA: "businessAreaKey manquant",
    COMPANY: "companyKey manquant",
    ACCOUNT: "accountingAccountKey manquant",
    PHASE: "phaseCode manquant",
    AUDIT: "auditTrackingCode manquant",
}
OUTLIER_LABEL = "valeur aberrante (>{deviations:g} écarts-types)"
NOT_FINITE_LABEL = "valeur non finie"
MISSING_AMOUNT_LABEL = "valeur manquante"


def _is_nan_or_infinite() -> Column:
    return isnotnull(AMOUNT) & ~is_finite(AMOUNT)


def is_rejected(limit: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a staged row has at least one of the ``rejection_reasons``."""
    is_invalid_amount = (
        ~is_finite(AMOUNT) if rules.reject_missing_amount else _is_nan_or_infinite()
    )
    return ~has_complete_key() | exceeds_limit(limit) | is_invalid_amount


def rejection_reasons(limit: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return an array with the label of each rule that a staged row violates."""
    labels = [
        when(isnull(column), label) for column, label in MISSING_KEY_LABELS.items()
    ]
    labels.append(
        when(exceeds_limit(limit), OUTLIER_LABEL.format(deviations=rules.deviations))
    )
    labels.append(when(_is_nan_or_infinite(), NOT_FINITE_LABEL))
    if rules.reject_missing_amount:
        labels.append(when(isnull(AMOUNT), MISSING_AMOUNT_LABEL))
    return array_compact(array(*labels))


def get_rejected_rows(
    staged: DataFrame, limit: Column | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the invalid staged rows as is, including duplicates, with ``rejection_reason`` added. Needs no shuffle.

    By default the limit is computed from all finite amounts, including rows with incomplete keys, so it
    differs slightly from the ledger's limit.
    """
    limit = outlier_limit(staged, rules.deviations) if limit is None else limit
    rejected = staged.filter(is_rejected(limit, rules))
    return rejected.withColumn(
        "rejection_reason", array_join(rejection_reasons(limit, rules), ", ")
    )
