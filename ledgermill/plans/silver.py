"""Jobs that maintain the ledger table. The month is part of the key, so each job works per month partition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from ledgermill.functions.dates import EPOCH
from ledgermill.operators.keys import Sampler
from ledgermill.operators.outliers import is_within_limit
from ledgermill.operators.replay import with_run_limits
from ledgermill.operators.silver import (
    clean_ledger_rows,
    filter_inliers,
    compute_silver_threshold,
)
from ledgermill.operators.versions import (
    VERSION_PRECEDENCE,
    filter_loaded_after,
    newest_versions,
)
from ledgermill.rules import DEFAULT_RULES, Rules
from ledgermill.schema import LEDGER_COLUMNS, LEDGER_KEY, MONTH
from ledgermill.sources.tables import PartitionedTable


def _with_processed_at(df: DataFrame) -> DataFrame:
    return df.select(*LEDGER_COLUMNS, current_timestamp().alias("_silver_processed_at"))


def _filter_unmerged(staged: DataFrame, silver: PartitionedTable) -> DataFrame:
    return filter_loaded_after(staged, silver.newest_load() or EPOCH)


def upsert_versions(
    updates_df: DataFrame,
    silver: PartitionedTable,
    write_id: str | None = None,
    *,
    sample: Sampler | None = None,
) -> list[str]:
    """Upsert accepted rows into the ledger, keeping the latest version of each key; return the affected months.

    The batch is deduplicated first. Only files matching its months, companies and profit centres are
    then rewritten. Versions older than the stored one are ignored.
    """
    return silver.upsert(
        _with_processed_at(newest_versions(updates_df, sample)),
        LEDGER_KEY,
        write_id,
        precedence=VERSION_PRECEDENCE,
    )


def rebuild(
    staged: DataFrame, silver: PartitionedTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the ledger with the latest valid, non-outlier version of each key in the staged rows."""
    silver.replace(
        _with_processed_at(
            clean_ledger_rows(
                staged, compute_silver_threshold(staged, rules.deviations)
            )
        ),
        most_rows=staged.count(),
    )


def merge_new_loads(
    staged: DataFrame,
    silver: PartitionedTable,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
) -> list[str]:
    """Clean the loads after the ledger's high-water mark as one batch and upsert them.

    Creates the ledger if needed and returns the rewritten months. Repeating a ``run_id`` is a no-op.
    Otherwise, if the run's latest load contained only outliers, it would remain above the high-water
    mark and a retry would evaluate it against a threshold computed from that load alone.
    """
    if silver.has_write(run_id):
        return silver.partitions_replaced_by(run_id)
    batch_df = _filter_unmerged(staged, silver)
    threshold = compute_silver_threshold(
        batch_df if rules.limit_scope == "batch" else staged, rules.deviations
    )

    def sample_inliers(fraction: float) -> DataFrame:
        # Sample before filtering so that the month is parsed only for the sampled rows.
        return filter_inliers(batch_df.sample(fraction=fraction, seed=0), threshold)

    return upsert_versions(
        filter_inliers(batch_df, threshold), silver, run_id, sample=sample_inliers
    )


def replay_loads(
    staged: DataFrame, silver: PartitionedTable, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Replay missed loads into the ledger, with the same result as merging them one at a time.

    Each load uses its own outlier threshold, but the affected months are rewritten once rather than per load.
    """
    if rules.limit_scope != "batch":
        raise ValueError(
            "a replay judges each load by its own limit, so it needs the limit scope 'batch'"
        )
    with_thresholds_df = with_run_limits(
        _filter_unmerged(staged, silver), rules.deviations
    )
    return upsert_versions(
        with_thresholds_df.filter(is_within_limit(col("run_limit"))), silver
    )


def backfill_months(
    staged: DataFrame,
    silver: PartitionedTable,
    start_month: date,
    end_month: date,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Rebuild the partitions from ``start_month`` to ``end_month`` inclusive and return those months.

    Keys in these months that are missing from bronze are deleted. The outlier threshold uses all staged rows.
    """
    month_indexes = range(
        start_month.year * 12 + start_month.month - 1,
        end_month.year * 12 + end_month.month,
    )
    months = [
        date(index // 12, index % 12 + 1, 1).isoformat() for index in month_indexes
    ]
    if not months:
        raise ValueError(f"{start_month} lies after {end_month}")
    in_range_df = staged.filter(col(MONTH).between(months[0], months[-1]))
    backfill_df = _with_processed_at(
        clean_ledger_rows(
            in_range_df, compute_silver_threshold(staged, rules.deviations)
        )
    )
    silver.replace_partitions(backfill_df, months, most_rows=in_range_df.count())
    return months


def rewrite_layout(ledger: DataFrame, silver: PartitionedTable) -> None:
    """Rewrite ``ledger`` in the storage layout of ``silver``, which may also be its source table.

    The data is unchanged, and the new files are published only if the row counts match for every month.
    """

    def validate_month_counts(written_df: DataFrame) -> None:
        signed_df = ledger.select(MONTH, lit(1).alias("sign")).union(
            written_df.select(MONTH, lit(-1))
        )
        mismatched_months = silver.partitions_of(
            signed_df.groupBy(MONTH).agg(F.sum("sign").alias("gap")).filter("gap <> 0")
        )
        if mismatched_months:
            raise RuntimeError(f"row counts changed in the months {mismatched_months}")

    silver.replace(ledger, audit=validate_month_counts)
