"""Definitions of the pipeline's nine models and their nineteen data quality tests."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgermill.operators import gold
from ledgermill.operators.quality import NotNull, Unique
from ledgermill.plans.warehouse import FINANCE_NAMESPACE, GOLD_NAMESPACE
from ledgermill.schema import ACCOUNT, AMOUNT, COMPANY, LEDGER_KEY, MONTH, PROFIT_CENTER


@dataclass(frozen=True)
class Model:
    """A named dataset with its upstream dependencies and requested namespace.

    ``amount_column`` is summed for the control total. ``order_by`` is the display order only;
    tables are stored unsorted because a global sort is not preserved on read.
    """

    name: str
    reads: tuple[str, ...]
    namespace: str | None = None
    amount_column: str | None = AMOUNT
    order_by: tuple[str, ...] = ()

    def presented(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` in the model's display order, if it has one."""
        return df.orderBy(*map(expr, self.order_by)) if self.order_by else df


@dataclass(frozen=True, kw_only=True)
class Mart(Model):
    """A gold model, fully refreshed on every run as a pure function of its inputs and the named ``rules``."""

    compute: Callable[..., DataFrame]
    rules: tuple[str, ...] = ()
    reads: tuple[str, ...] = ("silver",)
    namespace: str | None = GOLD_NAMESPACE


STAGING = Model("staging", reads=("bronze",))
SILVER = Model("silver", reads=("staging",), namespace=FINANCE_NAMESPACE)
REJECTS = Model("rejects", reads=("staging",), namespace=FINANCE_NAMESPACE)
SUMMARY = Mart(
    "gold_budget_summary",
    compute=gold.budget_summary,
    amount_column="total_indicator_value",
    order_by=(MONTH, COMPANY),
)
VARIANCE = Mart(
    "gold_month_over_month_variance",
    compute=gold.month_over_month_variance,
    amount_column="total_value",
    order_by=(MONTH, COMPANY),
)
TOP_ACCOUNTS = Mart(
    "gold_top_accounts",
    compute=gold.top_accounts,
    amount_column="total_value",
    order_by=("rang",),
)
BREAKDOWN = Mart(
    "gold_profit_center_breakdown",
    compute=gold.profit_center_breakdown,
    amount_column="total_value",
    order_by=(MONTH, COMPANY, PROFIT_CENTER),
)
QUALITY_KPI = Mart(
    "gold_quality_kpi",
    compute=gold.quality_kpi,
    reads=("bronze", "silver", "rejects"),
    amount_column=None,
)
ANOMALIES = Mart(
    "gold_anomalies",
    compute=gold.anomalies,
    rules=("deviations",),
    order_by=(f"-abs({AMOUNT})",),
)

MARTS = (SUMMARY, VARIANCE, TOP_ACCOUNTS, BREAKDOWN, QUALITY_KPI, ANOMALIES)

# Models in a tier depend only on earlier tiers, so they can be built concurrently.
TIERS = ((STAGING,), (SILVER, REJECTS), MARTS)
MODELS = {model.name: model for tier in TIERS for model in tier}

SILVER_CHECKS = (
    NotNull(SILVER.name, LEDGER_KEY),
    Unique(SILVER.name, LEDGER_KEY, label="ledger_key"),
)
CHECKS = (
    *SILVER_CHECKS,
    NotNull(SUMMARY.name, (MONTH, "total_indicator_value")),
    NotNull(VARIANCE.name, (MONTH, "total_value")),
    NotNull(TOP_ACCOUNTS.name, (ACCOUNT, "rang")),
    Unique(TOP_ACCOUNTS.name, ("rang",)),
    NotNull(BREAKDOWN.name, (MONTH, PROFIT_CENTER)),
    NotNull(QUALITY_KPI.name, ("total_bronze",)),
)
