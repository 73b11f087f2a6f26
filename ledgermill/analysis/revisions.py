"""Budget changes between loads, and previews of the next merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    year,
)

from ledgermill.functions.amounts import total, total_where
from ledgermill.functions.columns import sum_where
from ledgermill.operators.joins import LookupTable
from ledgermill.operators.keys import (
    PARTITION_ID,
    repartition_by_key,
    join_on_key,
    key_window,
    with_key_hash,
)
from ledgermill.operators.silver import filter_inliers, filter_unmerged_rows
from ledgermill.operators.staging import has_complete_key
from ledgermill.operators.versions import (
    deduplicate_per_load,
    newest_versions,
    with_load_numbers,
)
from ledgermill.schema import (
    AMOUNT,
    COMPANY,
    SOURCE_FILE,
    LEDGER_KEY,
    INGESTED_AT,
    MONTH,
    PROFIT_CENTER,
    YEAR,
)
from ledgermill.sources.scratch import materialize_with_metrics

# Explode long validity periods in batches of this many loads to bound the array size per row.
_LOADS_PER_BATCH = 1024


def _get_amounts_by_load(staged: DataFrame) -> DataFrame:
    """Return each key's inlier amount per load, with its previous amount and previous and next load times."""
    version_window = key_window().orderBy(INGESTED_AT)
    return deduplicate_per_load(filter_inliers(staged)).withColumns(
        {
            "old_value": lag(AMOUNT).over(version_window),
            "key_loaded_before": lag(INGESTED_AT).over(version_window),
            "key_loaded_next": lead(INGESTED_AT).over(version_window),
        }
    )


def build_revision_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's amount, with version numbers and validity intervals.

    A load that repeats the amount, or omits the key, neither starts nor ends a version.
    """
    version_window = key_window().orderBy(INGESTED_AT)
    return (
        _get_amounts_by_load(staged)
        .filter(f"{AMOUNT} IS DISTINCT FROM old_value")
        .select(
            *LEDGER_KEY,
            row_number().over(version_window).alias("version_no"),
            AMOUNT,
            col(INGESTED_AT).alias("valid_from"),
            lead(INGESTED_AT).over(version_window).alias("valid_to"),
            SOURCE_FILE,
        )
    )


def build_load_bridge(staged: DataFrame) -> DataFrame:
    """Summarize added, dropped and revised keys and amounts between consecutive loads per company and year.

    To avoid a self-join, keys are aggregated by their own previous and next loads. Only those aggregates
    are compared with the company's previous and next loads.
    """
    load_window = Window.partitionBy(COMPANY, YEAR).orderBy(INGESTED_AT)
    bridge = _aggregate_changes_by_load(
        _with_adjacent_loads(_aggregate_cohorts(staged))
    ).select(
        COMPANY,
        YEAR,
        INGESTED_AT,
        "previous_load",
        "added_keys",
        lag("leaving_keys").over(load_window).alias("dropped_keys"),
        "revised_keys",
        lag("new_total").over(load_window).alias("previous_total"),
        "added_amount",
        lag("leaving_amount").over(load_window).alias("dropped_amount"),
        "revised_amount",
        "new_total",
    )
    return bridge.dropna(subset=["previous_load"])


def _aggregate_cohorts(staged: DataFrame) -> DataFrame:
    """Aggregate key counts and amounts by company, year, load and the key's previous and next loads."""
    is_revised = col(AMOUNT) != col("old_value")
    return (
        _get_amounts_by_load(staged)
        .groupBy(
            COMPANY,
            year(MONTH).alias(YEAR),
            INGESTED_AT,
            "key_loaded_before",
            "key_loaded_next",
        )
        .agg(
            count("*").alias("keys"),
            total(AMOUNT).alias("amount"),
            count_if(is_revised).alias("revised"),
            (
                total_where(is_revised, AMOUNT) - total_where(is_revised, "old_value")
            ).alias("revision"),
        )
    )


def _with_adjacent_loads(cohorts: DataFrame) -> DataFrame:
    """Add the ``previous_load`` and ``next_load`` of each cohort's company and year."""
    company_year = Window.partitionBy(COMPANY, YEAR)
    load_window = company_year.orderBy("load_no")
    return cohorts.withColumn(
        "load_no", dense_rank().over(company_year.orderBy(INGESTED_AT))
    ).withColumns(
        {
            "previous_load": F.max(INGESTED_AT).over(load_window.rangeBetween(-1, -1)),
            "next_load": F.max(INGESTED_AT).over(load_window.rangeBetween(1, 1)),
        }
    )


def _aggregate_changes_by_load(cohorts: DataFrame) -> DataFrame:
    """Aggregate additions, revisions and keys missing from the next load, per company, year and load."""
    is_new = expr("key_loaded_before IS DISTINCT FROM previous_load")
    is_dropped_next = expr("key_loaded_next IS DISTINCT FROM next_load")
    return cohorts.groupBy(COMPANY, YEAR, INGESTED_AT, "previous_load").agg(
        sum_where(is_new, "keys").alias("added_keys"),
        sum_where(is_dropped_next, "keys").alias("leaving_keys"),
        sum_where(~is_new, "revised").alias("revised_keys"),
        total_where(is_new, "amount").alias("added_amount"),
        total_where(is_dropped_next, "amount").alias("leaving_amount"),
        total_where(~is_new, "revision").alias("revised_amount"),
        total("amount").alias("new_total"),
    )


def compute_budget_as_of_loads(staged: DataFrame) -> DataFrame:
    """Compute the key count and total per company and budget year as of each load.

    An amount is valid from its load until its key's next load. To avoid rebuilding the ledger per load,
    amounts are aggregated once per validity period, then exploded across the loads in that period.
    """
    loads, metrics = materialize_with_metrics(
        staged.select(INGESTED_AT).distinct(), "loads"
    )
    load_numbers = LookupTable(with_load_numbers(loads), [INGESTED_AT])
    periods = (
        _get_amounts_by_load(staged)
        .groupBy(
            COMPANY,
            year(MONTH).alias(YEAR),
            INGESTED_AT,
            col("key_loaded_next").alias("until"),
        )
        .agg(count("*").alias("keys"), total(AMOUNT).alias("amount"))
    )
    end_load_numbers = LookupTable(
        load_numbers.table.toDF("until", "until_no"), ["until"]
    )
    last_load_no = coalesce(col("until_no") - 1, lit(metrics["rows"]))
    totals_by_load = (
        end_load_numbers.join_to(load_numbers.join_to(periods), "left")
        .withColumn(
            "first", explode(sequence("load_no", last_load_no, lit(_LOADS_PER_BATCH)))
        )
        .withColumn(
            "load_no",
            explode(
                sequence(
                    "first", least(col("first") + _LOADS_PER_BATCH - 1, last_load_no)
                )
            ),
        )
        .groupBy("load_no", COMPANY, YEAR)
        .agg(F.sum("keys").alias("nb_keys"), total("amount").alias("total_value"))
    )
    as_of_totals = totals_by_load.join(
        load_numbers.table.toDF("as_of", "load_no"), "load_no"
    )
    return as_of_totals.select("as_of", COMPANY, YEAR, "nb_keys", "total_value")


def preview_merge_changes(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each key in the next incremental merge as ``insert``, ``update`` or ``unchanged``."""
    batch = with_key_hash(filter_inliers(filter_unmerged_rows(staged, ledger)))
    incoming = newest_versions(batch).withColumnRenamed(AMOUNT, "new_value")
    existing = ledger.select(*LEDGER_KEY, col(AMOUNT).alias("old_value"))
    change_type = (
        when(isnull("old_value"), "insert")
        .when(expr("old_value <> new_value"), "update")
        .otherwise("unchanged")
    )
    return join_on_key(incoming, existing, "left").select(
        *LEDGER_KEY,
        change_type.alias("change_type"),
        "old_value",
        "new_value",
        INGESTED_AT,
        SOURCE_FILE,
    )


def compute_merge_backlog(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count, per month, the rows and keys past the ledger's high-water mark and the rows a merge would rewrite."""

    def aggregate_by_key(df: DataFrame, *partition_cols: str) -> DataFrame:
        return df.groupBy(*LEDGER_KEY, *partition_cols).agg(
            F.sum("waiting").alias("waiting"),
            F.sum("stored").alias("stored"),
            F.min(INGESTED_AT).alias(INGESTED_AT),
        )

    unmerged = filter_unmerged_rows(staged, ledger).filter(has_complete_key())
    combined = unmerged.selectExpr(
        *LEDGER_KEY, "1L AS waiting", "0L AS stored", INGESTED_AT
    ).unionByName(
        ledger.selectExpr(*LEDGER_KEY, "0L AS waiting", "1L AS stored"),
        allowMissingColumns=True,
    )
    key_counts = aggregate_by_key(
        repartition_by_key(combined, aggregate_by_key), PARTITION_ID
    )
    monthly_counts = key_counts.groupBy(MONTH).agg(
        F.sum("waiting").alias("waiting_rows"),
        count_if(expr("waiting > 0")).alias("waiting_keys"),
        count_if(expr("stored = 0")).alias("new_keys"),
        F.min(INGESTED_AT).alias("oldest_load"),
        F.sum("stored").alias("ledger_rows"),
    )
    return monthly_counts.filter("waiting_rows > 0")


def find_withdrawn_keys(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ledger rows missing from the latest export for their profit centre and year.

    Merges only upsert and never delete, so these rows would stay in the budget indefinitely.
    """
    keyed_rows = staged.filter(has_complete_key())
    latest_loads = LookupTable(
        keyed_rows.groupBy(PROFIT_CENTER, year(MONTH).alias(YEAR)).agg(
            F.max(INGESTED_AT).alias("newest_load")
        ),
        [PROFIT_CENTER, YEAR],
    )

    def with_latest_load(df: DataFrame) -> DataFrame:
        return latest_loads.join_to(df.withColumn(YEAR, year(MONTH)))

    current_keys = (
        with_latest_load(keyed_rows)
        .filter(f"{INGESTED_AT} = newest_load")
        .select(*LEDGER_KEY)
    )
    stale_rows = (
        with_latest_load(ledger)
        .filter(f"{INGESTED_AT} < newest_load")
        .select(*LEDGER_KEY, AMOUNT, INGESTED_AT, "newest_load")
    )
    return join_on_key(stale_rows, with_key_hash(current_keys).distinct(), "left_anti")
