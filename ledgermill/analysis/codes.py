"""Data quality checks for codes: raw column profiles, spelling variants, new codes and suggestions for missing ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    struct,
    trim,
    when,
)

from ledgermill.functions.columns import sum_where
from ledgermill.operators.joins import LookupTable
from ledgermill.schema import (
    BUDGET_LINE,
    BUSINESS_AREA,
    COMPANY,
    SOURCE_FILE,
    INGESTED_AT,
    PROFIT_CENTER,
    RAW_TEXT_COLUMNS,
)
from ledgermill.sources.scratch import materialize


def count_codes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name, code, count`` for several text columns in one scan, including null codes."""
    return (
        df.unpivot(list(by), list(columns), "column_name", "code")
        .groupBy(*by, "column_name", "code")
        .count()
    )


def _most_frequent_code() -> Column:
    """Aggregate ``count_codes`` output to the most frequent ``code`` and its ``count``, breaking ties by lowest code."""
    return F.min(when(isnotnull("code"), struct(-col("count"), "code", "count")))


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each text column per load: null, blank and padded row counts, distinct count, max length and mode.

    String checks run once per distinct value rather than once per row.
    """
    code, trimmed = col("code"), trim("code")
    return (
        count_codes(bronze, RAW_TEXT_COLUMNS, by=[INGESTED_AT])
        .groupBy(INGESTED_AT, "column_name")
        .agg(
            sum_where(code.isNull(), "count").alias("null_rows"),
            sum_where(trimmed == "", "count").alias("blank_rows"),
            sum_where((trimmed != "") & (trimmed != code), "count").alias(
                "padded_rows"
            ),
            count(code).alias("distinct_values"),
            F.max(length(code)).alias("max_length"),
            _most_frequent_code()["code"].alias("top_value"),
            coalesce(_most_frequent_code()["count"], lit(0)).alias("top_rows"),
        )
    )


def find_spelling_variants(ledger: DataFrame) -> DataFrame:
    """Map code variants to their most frequent spelling, ignoring surrounding spaces, leading zeros and case."""
    normalized_code = lower(ltrim(trim("code"), lit("0")))
    spellings = materialize(
        count_codes(ledger, BUDGET_LINE).withColumn("plain", normalized_code),
        "spellings",
    )
    ambiguous = (
        spellings.groupBy("column_name", "plain")
        .agg(_most_frequent_code().alias("usual"), count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return (
        LookupTable(ambiguous, ["column_name", "plain"])
        .join_to(spellings)
        .filter("code <> usual.code")
        .selectExpr(
            "column_name",
            "code AS spelling",
            "usual.code AS usual_spelling",
            "count AS nb_lignes",
            "usual.count AS usual_rows",
        )
    )


def find_new_codes(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return staged codes absent from the same ledger column, with their row count, file count and first load."""
    known_codes = LookupTable(
        count_codes(ledger, BUDGET_LINE).drop("count"), ["column_name", "code"]
    )
    staged_codes = staged.unpivot(
        [SOURCE_FILE, INGESTED_AT], list(BUDGET_LINE), "column_name", "code"
    ).dropna(subset=["code"])
    return (
        known_codes.join_to(staged_codes, "left_anti")
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("nb_lignes"),
            count_distinct(SOURCE_FILE).alias("nb_files"),
            F.min(INGESTED_AT).alias("first_load"),
        )
    )


def suggest_missing_codes(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Suggest a value for each missing company or business area, using the profit centre's most frequent one."""
    imputable_columns = (COMPANY, BUSINESS_AREA)
    join_keys = [PROFIT_CENTER, "column_name"]
    incomplete = staged.filter(
        isnotnull(PROFIT_CENTER) & (isnull(COMPANY) | isnull(BUSINESS_AREA))
    )
    null_counts = count_codes(incomplete, imputable_columns, by=[PROFIT_CENTER]).filter(
        "code IS NULL"
    )
    suggestions = (
        count_codes(ledger, imputable_columns, by=[PROFIT_CENTER])
        .groupBy(*join_keys)
        .agg(
            _most_frequent_code()["code"].alias("proposed_code"),
            (_most_frequent_code()["count"] / F.sum("count")).alias("confidence"),
        )
    )
    return null_counts.select(*join_keys, col("count").alias("missing_rows")).join(
        suggestions, join_keys, "left"
    )
