"""Outlier diagnostics: the sources of extreme amounts and the thresholds that would detect them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log,
    make_date,
    posexplode,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
    year,
)

from ledgermill.functions.amounts import is_finite, total
from ledgermill.functions.dates import pivot_by_month
from ledgermill.operators.joins import LookupTable, prefilter_by_keys, tiled_join
from ledgermill.operators.keys import PARTITION_ID, repartition_by_key
from ledgermill.operators.outliers import exceeds_limit, limit_agg
from ledgermill.operators.running import compute_exact_medians
from ledgermill.operators.silver import compute_silver_threshold, filter_valid_rows
from ledgermill.operators.staging import is_valid_row
from ledgermill.rules import OUTLIER_STDDEVS
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    BUDGET_LINE,
    COMPANY,
    COST_CENTER,
    SOURCE_FILE,
    LEDGER_KEY,
    INGESTED_AT,
    MONTH,
    YEAR,
)
from ledgermill.sources.scratch import materialize

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_TO_STDDEV = 1.4826

# Factors by which an amount with two or three decimal places is inflated when its decimal separator is dropped.
DECIMAL_ERROR_FACTORS = (100, 1000)

# Sentinel value that planners enter when an amount is not yet known.
PLACEHOLDER_AMOUNT = 1.0


def find_extreme_totals(staged: DataFrame) -> DataFrame:
    """Return account and company pairs whose absolute total exceeds the silver threshold, with their largest row.

    A ``largest_share`` near 1 means the total comes from a single bad row rather than a systematic issue.
    """
    valid_rows = filter_valid_rows(staged)
    threshold = compute_silver_threshold(staged)
    group_keys = (ACCOUNT, COMPANY, SOURCE_FILE)
    # Plain sums need no sort and prune most pairs. Halving the threshold leaves ample margin for rounding error.
    approx_totals = valid_rows.groupBy(ACCOUNT, COMPANY).agg(
        F.sum(F.abs(AMOUNT)).alias("size")
    )
    candidates = approx_totals.filter(col("size") >= threshold / 2)

    def aggregate_totals(df: DataFrame, *partition_columns: str) -> DataFrame:
        return df.groupBy(*group_keys, *partition_columns).agg(
            total("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.min("largest").alias("largest"),
        )

    sort_key = struct(
        -F.abs(AMOUNT), (-col(AMOUNT)).alias("negated"), SOURCE_FILE, MONTH, COST_CENTER
    )
    candidate_rows = prefilter_by_keys(
        valid_rows, candidates, (ACCOUNT, COMPANY)
    ).select(
        *group_keys,
        F.abs(AMOUNT).alias("size"),
        lit(1).cast("bigint").alias("rows"),
        sort_key.alias("largest"),
    )
    file_totals = aggregate_totals(
        repartition_by_key(candidate_rows, aggregate_totals, group_keys, COMPANY),
        PARTITION_ID,
    )
    pair_totals = file_totals.groupBy(ACCOUNT, COMPANY).agg(
        total("size").alias("total_absolute_value"),
        F.sum("rows").alias("nb_lignes"),
        count("*").alias("nb_files"),
        F.min("largest").alias("largest"),
    )
    return (
        pair_totals.filter(col("total_absolute_value") > threshold)
        .selectExpr(
            "*",
            "-largest.negated AS largest_value",
            "abs(largest.negated) / total_absolute_value AS largest_share",
            *[f"largest.{name}" for name in (SOURCE_FILE, MONTH, COST_CENTER)],
        )
        .drop("largest")
    )


def find_offsetting_pairs(staged: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return pairs of positive and negative outliers on different accounts that offset within ``tolerance``.

    Both share a file, month and cost centre, which indicates a faulty extraction. Absolute amounts are
    assigned to logarithmic buckets slightly wider than the tolerance, so each amount is joined only
    against its own bucket and the two adjacent ones.
    """
    join_keys = [SOURCE_FILE, MONTH, COST_CENTER]
    bucket = floor(log(F.abs(AMOUNT)) / (-1.01 * math.log1p(-tolerance)))
    outlier_rows = (
        filter_valid_rows(staged)
        .filter(exceeds_limit(compute_silver_threshold(staged)))
        .select(*join_keys, ACCOUNT, AMOUNT)
    )
    distinct_outliers = materialize(outlier_rows.distinct(), "outliers")

    def prefix_columns(sign: str, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {ACCOUNT: f"{sign}_account", AMOUNT: f"{sign}_value"}
        )

    positive = distinct_outliers.filter(col(AMOUNT) > 0).withColumn("band", bucket)
    negative = distinct_outliers.filter(col(AMOUNT) < 0).withColumn(
        "band", explode(sequence(bucket - 1, bucket + 1))
    )
    pairs = tiled_join(
        prefix_columns("positive", positive),
        prefix_columns("negative", negative),
        [*join_keys, "band"],
    )
    return (
        pairs.drop("band")
        .withColumn("net_value", expr("positive_value + negative_value"))
        .filter("positive_account <> negative_account")
        .filter(
            F.abs("net_value")
            <= expr("greatest(positive_value, -negative_value)") * tolerance
        )
    )


def compute_limits_by_load(staged: DataFrame) -> DataFrame:
    """Compute the silver and reject thresholds independently for each load, and count the valid rows they affect.

    A row between the two thresholds is written to both the ledger and the reject archive, or to neither.
    """
    abs_amount = F.abs(AMOUNT)
    magnitudes = staged.select(
        INGESTED_AT,
        when(is_valid_row(), abs_amount).alias("usable"),
        when(is_finite(AMOUNT), abs_amount).alias("finite"),
    )
    valid_amount = col("usable")
    thresholds = LookupTable(
        magnitudes.groupBy(INGESTED_AT).agg(
            count(valid_amount).alias("usable_rows"),
            avg(valid_amount).alias("avg_abs_value"),
            stddev_samp(valid_amount).alias("stddev_abs_value"),
            limit_agg(valid_amount).alias("silver_limit"),
            limit_agg(col("finite")).alias("reject_limit"),
        ),
        [INGESTED_AT],
    )
    above_silver = valid_amount > col("silver_limit")
    above_reject = valid_amount > col("reject_limit")
    affected_counts = (
        thresholds.join_to(magnitudes)
        .groupBy(INGESTED_AT)
        .agg(
            count_if(above_silver).alias("rows_above"),
            count_if(above_silver != above_reject).alias("rows_between"),
        )
    )
    return thresholds.table.join(affected_counts, INGESTED_AT)


def find_account_outliers(
    ledger: DataFrame, num_stddevs: float = OUTLIER_STDDEVS
) -> DataFrame:
    """Return ledger rows that are outliers within their account, based on the median and median absolute deviation.

    Unlike the mean and standard deviation, these statistics are robust to outliers. Zero amounts
    are excluded from the threshold, and accounts with a MAD of zero are skipped.
    """
    magnitudes = ledger.filter(col(AMOUNT) != 0).select(
        ACCOUNT, F.abs(AMOUNT).alias("size")
    )
    medians = LookupTable(
        compute_exact_medians(magnitudes, [ACCOUNT], "size", "median_abs"), [ACCOUNT]
    )
    abs_deviations = medians.join_to(magnitudes).select(
        ACCOUNT, expr("abs(size - median_abs) AS distance")
    )
    mad_by_account = compute_exact_medians(
        abs_deviations, [ACCOUNT], "distance", "mad"
    ).filter("mad > 0")
    account_threshold = col("median_abs") + col("mad") * (num_stddevs * MAD_TO_STDDEV)
    thresholds = mad_by_account.join(medians.table, ACCOUNT).select(
        ACCOUNT, "median_abs", account_threshold.alias("account_limit")
    )
    outliers = (
        LookupTable(thresholds, [ACCOUNT])
        .join_to(ledger)
        .filter(F.abs(AMOUNT) > col("account_limit"))
    )
    return outliers.select(*LEDGER_KEY, AMOUNT, "median_abs", "account_limit")


def find_decimal_errors(ledger: DataFrame, min_months: int = 6) -> DataFrame:
    """Return amounts that appear to be missing a decimal separator, with a corrected ``proposed_value``.

    These are far below any global threshold, but within a factor of two of 100 or 1,000 times the median
    absolute amount for their budget line and year. Zeros and placeholders do not count towards ``min_months``.
    """
    eligible_rows = ledger.filter(~col(AMOUNT).isin(0.0, PLACEHOLDER_AMOUNT))
    yearly_stats = eligible_rows.groupBy(*BUDGET_LINE, year(MONTH).alias(YEAR)).agg(
        array(*pivot_by_month(F.max, col(AMOUNT))).alias("amounts"),
        count("*").cast("int").alias("months"),
        (F.max(F.abs(AMOUNT)) / F.min(F.abs(AMOUNT))).alias("span"),
    )
    candidates = yearly_stats.filter(
        (col("months") >= min_months) & (col("span") >= min(DECIMAL_ERROR_FACTORS) / 2)
    )
    monthly_amounts = candidates.withColumn(
        "sizes", sort_array(transform(array_compact("amounts"), F.abs))
    ).select(
        "*",
        expr(
            "sizes[(months - 1) div 2] / 2 + sizes[months div 2] / 2 AS usual_abs_value"
        ),
        posexplode("amounts").alias("place", AMOUNT),
    )
    ratio = F.abs(AMOUNT) / col("usual_abs_value")
    factor = coalesce(
        *[
            when(ratio.between(factor / 2, factor * 2), factor)
            for factor in DECIMAL_ERROR_FACTORS
        ]
    )
    return (
        monthly_amounts.withColumns(
            {MONTH: make_date(YEAR, col("place") + 1, lit(1)), "factor": factor}
        )
        .dropna(subset=["factor"])
        .selectExpr(
            *LEDGER_KEY,
            AMOUNT,
            "usual_abs_value",
            "factor",
            f"{AMOUNT} / factor AS proposed_value",
        )
    )
