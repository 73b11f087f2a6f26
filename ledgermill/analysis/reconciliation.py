"""Bronze-to-silver reconciliation: the outcome of cleaning for each row and the impact of outlier filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    size,
    struct,
    when,
)

from ledgermill.functions.amounts import is_finite, total
from ledgermill.functions.dates import EPOCH
from ledgermill.operators.joins import prefilter_by_keys
from ledgermill.operators.keys import group_by_key
from ledgermill.operators.outliers import is_within_limit, collect_limit, outlier_limit
from ledgermill.operators.rejects import is_rejected, rejection_reasons
from ledgermill.operators.replay import with_run_limits
from ledgermill.operators.silver import (
    clean_ledger_rows,
    compute_silver_threshold,
    filter_valid_rows,
)
from ledgermill.operators.staging import has_complete_key
from ledgermill.schema import (
    AMOUNT,
    COMPANY,
    SOURCE_FILE,
    LEDGER_KEY,
    INGESTED_AT,
    MONTH,
)


def _latest_version(condition: Column) -> Column:
    """Aggregate to the load time, file and amount of a key's latest row that matches ``condition``."""
    return F.max(when(condition, struct(INGESTED_AT, SOURCE_FILE, AMOUNT)))


def count_row_outcomes(staged: DataFrame) -> DataFrame:
    """Count rows by load, by outcome in a full ledger refresh, and by whether they go to the reject archive.

    The two tables use different thresholds and neither accepts a null amount, so a row can be in both or
    in neither. Every inlier is first counted as superseded, then the row that survives deduplication for
    each key is reclassified as kept. This avoids ranking the rows within each key.
    """
    silver_threshold = compute_silver_threshold(staged)
    reject_threshold = lit(collect_limit(staged))
    outcome = (
        when(~has_complete_key(), "incomplete_key")
        .when(isnull(AMOUNT), "no_amount")
        .when(~is_finite(AMOUNT), "not_finite")
        .when(is_within_limit(silver_threshold), "superseded")
        .otherwise("outlier")
    )
    rejected = is_rejected(reject_threshold).alias("rejected")
    initial_outcomes = staged.select(
        INGESTED_AT, rejected, outcome.alias("silver_fate"), lit(1).alias("rows")
    )
    adjustments = clean_ledger_rows(staged, silver_threshold).select(
        INGESTED_AT, rejected, expr("stack(2, 'kept', 1, 'superseded', -1)")
    )
    counts = (
        initial_outcomes.union(adjustments)
        .groupBy(INGESTED_AT, "silver_fate", "rejected")
        .agg(F.sum("rows").alias("nb_lignes"))
    )
    return counts.filter("nb_lignes > 0")


def count_reject_reasons(staged: DataFrame) -> DataFrame:
    """For each file and reject reason, return the row count, its share of the file, and the count with no other reason."""
    threshold = outlier_limit(staged)
    rejected_rows = staged.filter(is_rejected(threshold)).select(
        SOURCE_FILE, rejection_reasons(threshold).alias("reasons")
    )
    counts = (
        rejected_rows.withColumn("reason", explode("reasons"))
        .groupBy(SOURCE_FILE, "reason")
        .agg(
            count("*").alias("nb_lignes"),
            count_if(size("reasons") == 1).alias("sole_reason_rows"),
        )
    )
    with_file_counts = counts.join(staged.groupBy(SOURCE_FILE).count(), SOURCE_FILE)
    return with_file_counts.withColumn("file_share", expr("nb_lignes / count")).drop(
        "count"
    )


def find_stale_rows(staged: DataFrame) -> DataFrame:
    """Return keys with a stale amount after a full refresh because the rows from their latest load were dropped."""
    has_finite_amount = is_finite(AMOUNT)
    flagged = staged.filter(has_complete_key()).withColumn(
        "plausible",
        has_finite_amount & is_within_limit(compute_silver_threshold(staged)),
    )
    latest_by_key = group_by_key(
        prefilter_by_keys(flagged, flagged.filter("plausible IS NOT TRUE"), LEDGER_KEY)
    ).agg(
        _latest_version(col("plausible")).alias("kept"),
        F.max(INGESTED_AT).alias("newest_load"),
        F.max(when(has_finite_amount, col(INGESTED_AT))).alias("newest_with_amount"),
    )
    return latest_by_key.filter(f"newest_load > kept.{INGESTED_AT}").selectExpr(
        *LEDGER_KEY,
        f"kept.{AMOUNT} AS kept_value",
        f"kept.{INGESTED_AT} AS kept_load",
        "newest_load",
        "if(newest_with_amount = newest_load, 'outlier', 'no_amount') AS cause",
    )


def compute_exclusion_impact(staged: DataFrame) -> DataFrame:
    """Return the monthly company totals affected by outlier filtering, with and without outliers.

    Both versions come from a single aggregation by key, restricted to months and companies that have an outlier.
    """
    flagged = filter_valid_rows(staged).withColumn(
        "plausible", is_within_limit(compute_silver_threshold(staged))
    )
    latest_by_key = group_by_key(
        prefilter_by_keys(
            flagged, flagged.filter("plausible IS NOT TRUE"), (MONTH, COMPANY)
        )
    ).agg(
        _latest_version(lit(True))[AMOUNT].alias("unlimited"),
        _latest_version(col("plausible"))[AMOUNT].alias("limited"),
    )
    totals = latest_by_key.groupBy(MONTH, COMPANY).agg(
        count_if(expr("unlimited IS DISTINCT FROM limited")).alias("changed_keys"),
        count_if(isnull("limited")).alias("lost_keys"),
        total("unlimited").alias("total_with_outliers"),
        total(coalesce("limited", lit(0.0))).alias("total_without_outliers"),
    )
    return totals.filter("changed_keys > 0")


def find_refresh_drift(staged: DataFrame) -> DataFrame:
    """Return keys where a full refresh and incremental merges disagree because their outlier thresholds differ."""
    flagged = with_run_limits(staged, mark=EPOCH).withColumns(
        {
            "in_rebuild": is_within_limit(compute_silver_threshold(staged)),
            "in_replay": is_within_limit(col("run_limit")),
        }
    )
    mismatched_rows = flagged.filter("in_rebuild IS DISTINCT FROM in_replay")
    latest_by_key = group_by_key(
        prefilter_by_keys(flagged, mismatched_rows, LEDGER_KEY)
    ).agg(
        _latest_version(col("in_rebuild"))[AMOUNT].alias("full_value"),
        _latest_version(col("in_replay"))[AMOUNT].alias("incremental_value"),
    )
    drift = (
        when(isnull("incremental_value"), "only_full")
        .when(isnull("full_value"), "only_incremental")
        .otherwise("different")
    )
    drifted_keys = latest_by_key.filter("full_value IS DISTINCT FROM incremental_value")
    return drifted_keys.select(
        *LEDGER_KEY, "full_value", "incremental_value", drift.alias("drift")
    )
