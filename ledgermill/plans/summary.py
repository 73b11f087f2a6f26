"""Refresh the budget summary incrementally by month instead of rebuilding it."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ledgermill.operators.gold import budget_summary
from ledgermill.plans.silver import merge_new_loads
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.sources.tables import PartitionedTable


def refresh_months(
    silver: PartitionedTable,
    summary: PartitionedTable,
    months: Collection[str],
    write_id: str | None = None,
) -> None:
    """Recompute the summary partitions for ``months`` from the ledger. Other months are neither read nor written."""
    summary.replace_partitions(
        budget_summary(silver.read_partitions(months)), months, write_id
    )


def merge_and_refresh(
    staged: DataFrame,
    silver: PartitionedTable,
    summary: PartitionedTable,
    run_id: str,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Merge new loads, refresh the summary for the affected months, and return those months.

    If interrupted between the steps, a retry with the same ``run_id`` reads the months from the ledger's commit record.
    """
    months = merge_new_loads(staged, silver, rules, run_id)
    refresh_months(silver, summary, months, run_id)
    return months
