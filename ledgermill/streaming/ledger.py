"""Streaming queries that update the ledger, reject archive and summary from staged bronze rows.

Any month can be revised at any time, so a watermark could never evict a key's state. The target table
therefore serves as the state, and each micro-batch rewrites only the affected files.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.dates import EPOCH
from ledgermill.operators.gold import budget_summary
from ledgermill.operators.outliers import exceeds_limit, collect_limit, outlier_limit
from ledgermill.operators.silver import (
    filter_inliers,
    compute_silver_threshold,
    filter_valid_rows,
)
from ledgermill.operators.versions import filter_loaded_after
from ledgermill.plans.rejects import build_archive_rows
from ledgermill.plans.silver import upsert_versions
from ledgermill.plans.summary import refresh_months
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.schema import STAGED_SCHEMA
from ledgermill.sources.tables import AppendTable, PartitionedTable, Table
from ledgermill.streaming.runner import StreamRun


def get_fixed_threshold(
    silver_table: Table, run: StreamRun, rules: Rules = DEFAULT_RULES
) -> float | None:
    """Return the ledger's outlier threshold as of the stream's first start.

    A fixed threshold makes a row's acceptance independent of micro-batch boundaries. Pass the same
    value to the upsert and archive queries so that every row is routed to exactly one of them.
    """
    return run.pinned(
        silver_table.spark,
        "limit",
        lambda: collect_limit(silver_table.read(), rules.deviations),
    )


def _filter_accepted(staged_df: DataFrame, threshold: float | None) -> DataFrame:
    return filter_valid_rows(staged_df).filter(~exceeds_limit(lit(threshold)))


def upsert_accepted_rows(
    staged_df: DataFrame,
    silver_table: PartitionedTable,
    threshold: float | None,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert valid rows that do not exceed ``threshold``. A late row never overwrites a newer version."""
    return run.start(
        _filter_accepted(staged_df, threshold),
        lambda batch_df, batch_id: upsert_versions(batch_df, silver_table, batch_id),
    )


def archive_rejected_rows(
    staged_df: DataFrame,
    archive_table: AppendTable,
    threshold: float | None,
    run: StreamRun,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Archive every row that ``upsert_accepted_rows`` rejects, including rows with a missing amount."""
    return run.start(
        build_archive_rows(
            staged_df, lit(threshold), replace(rules, reject_missing_amount=True)
        ),
        archive_table.append,
    )


def upsert_and_refresh_summary(
    staged_df: DataFrame,
    silver_table: PartitionedTable,
    summary_table: PartitionedTable,
    threshold: float | None,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert as in ``upsert_accepted_rows``, refreshing the affected summary months after each micro-batch.

    Aggregating the stream directly would count both a revision and the amount that it replaces.
    """
    if not summary_table.exists():
        summary_table.replace(budget_summary(silver_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        refresh_months(
            silver_table,
            summary_table,
            upsert_versions(batch_df, silver_table, batch_id),
            batch_id,
        )

    return run.start(_filter_accepted(staged_df, threshold), process_batch)


def clean_micro_batches(
    staged_df: DataFrame,
    silver_table: PartitionedTable,
    archive_table: AppendTable,
    run: StreamRun,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Process each micro-batch as an incremental run with its own ledger and archive outlier thresholds.

    Thresholds adapt to data drift, but depend on which loads arrive together. Each table skips loads up to
    its own high-water mark as of the first start, so the stream can take over from batch runs. As in batch
    runs, a load that does not advance a table's high-water mark, such as a single valid row, is re-evaluated
    with the next batch. Until then, its rows are buffered in a table under the checkpoint directory.
    """
    if rules.limit_scope != "batch":
        raise ValueError(
            "a stream sees only its new rows, so it needs the limit scope 'batch'"
        )
    ledger_watermark = _get_initial_watermark(silver_table, run, "ledger")
    archive_watermark = _get_initial_watermark(archive_table, run, "archive")
    ledger_buffer, archive_buffer = (
        Table(silver_table.spark, f"{run.checkpoint}/waiting/{name}", STAGED_SCHEMA)
        for name in ("ledger", "archive")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        unmerged_df = (
            ledger_buffer.recover()
            .read()
            .unionByName(filter_loaded_after(batch_df, ledger_watermark))
        )
        upsert_versions(
            filter_inliers(
                unmerged_df, compute_silver_threshold(unmerged_df, rules.deviations)
            ),
            silver_table,
            batch_id,
        )
        ledger_buffer.replace(
            filter_loaded_after(unmerged_df, silver_table.newest_load()), batch_id
        )

        unarchived_df = (
            archive_buffer.recover()
            .read()
            .unionByName(filter_loaded_after(batch_df, archive_watermark))
        )
        archive_table.append(
            build_archive_rows(
                unarchived_df, outlier_limit(unarchived_df, rules.deviations), rules
            ),
            batch_id,
        )
        archive_buffer.replace(
            filter_loaded_after(unarchived_df, archive_table.newest_load()), batch_id
        )

    return run.start(staged_df, process_batch)


def _get_initial_watermark(table: Table, run: StreamRun, name: str) -> datetime:
    watermark = run.pinned(
        table.spark, f"{name}-mark", lambda: (table.newest_load() or EPOCH).isoformat()
    )
    return datetime.fromisoformat(watermark)
