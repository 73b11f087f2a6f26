"""Jobs that maintain the reject archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp

from ledgermill.operators.outliers import outlier_limit
from ledgermill.operators.rejects import get_rejected_rows
from ledgermill.operators.versions import filter_loaded_after
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.sources.tables import AppendTable


def build_archive_rows(staged: DataFrame, threshold: Column, rules: Rules) -> DataFrame:
    """Return the rejected rows for the given outlier ``threshold``, with a ``_rejected_at`` timestamp for archiving."""
    return get_rejected_rows(staged, threshold, rules).withColumn(
        "_rejected_at", current_timestamp()
    )


def rebuild_archive(
    staged: DataFrame, archive: AppendTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the archive with the rejects from all staged rows."""
    archive.replace(
        build_archive_rows(staged, outlier_limit(staged, rules.deviations), rules)
    )


def append_new_rejects(
    staged: DataFrame,
    archive: AppendTable,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
) -> None:
    """Append the rejected rows loaded after the archive's high-water mark.

    This mark is independent of the ledger's. A load without rejects does not advance it, so the next run
    reprocesses that load and includes it in the outlier threshold. No row is appended twice.
    """
    if not archive.has_write(run_id):
        batch_df = filter_loaded_after(staged, archive.newest_load())
        threshold = outlier_limit(
            batch_df if rules.limit_scope == "batch" else staged, rules.deviations
        )
        archive.append(build_archive_rows(batch_df, threshold, rules), run_id)
