"""Declarative not-null and uniqueness tests, run together as one Spark plan."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, stack, when

from ledgermill.operators.keys import PARTITION_ID, repartition_by_key
from ledgermill.schema import PROFIT_CENTER


@dataclass(frozen=True)
class NotNull:
    """Check that ``model`` has no nulls in ``columns``. Each column is reported as a separate test."""

    model: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Unique:
    """Check that ``columns`` form a unique key of ``model``, treating nulls as equal."""

    model: str
    columns: tuple[str, ...]
    label: str | None = None


Check = NotNull | Unique


def run_checks(models: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Return one row per test: ``model, test_name, column_name, failures, failing_rows, passed``.

    ``failures`` counts null rows or distinct duplicate keys; ``failing_rows`` counts all affected rows.
    Failures are reported as rows, so a failing test never blocks the others. A uniqueness test also
    counts the nulls in its columns; a model's remaining not-null tests share one scan.
    """
    not_null_columns = defaultdict(list)
    unique_checks, reports = [], []
    for check in checks:
        if isinstance(check, NotNull):
            not_null_columns[check.model].extend(check.columns)
        else:
            unique_checks.append(check)
    for check in unique_checks:
        in_key = [
            column
            for column in check.columns
            if column in not_null_columns[check.model]
        ]
        not_null_columns[check.model] = [
            column for column in not_null_columns[check.model] if column not in in_key
        ]
        reports.append(_count_duplicate_keys(models[check.model], check, in_key))
    reports += [
        _count_nulls(models[model], model, columns)
        for model, columns in not_null_columns.items()
        if columns
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("failures") == 0
    )


def format_failed_tests(report: DataFrame) -> list[str]:
    """Return a message for each failed test in ``report``, or an empty list if all passed."""
    failed = (
        report.filter("NOT passed")
        .select("model", "test_name", "column_name", "failures")
        .collect()
    )
    return sorted(
        f"{model}: {test}({column}) has {count} failures"
        for model, test, column, count in failed
    )


def _count_nulls(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    columns = list(dict.fromkeys(columns))
    null_counts = df.agg(
        *[count_if(isnull(column)).alias(column) for column in columns]
    )
    return null_counts.unpivot([], columns, "column_name", "failures").select(
        lit(model).alias("model"),
        lit("not_null").alias("test_name"),
        "column_name",
        "failures",
        col("failures").alias("failing_rows"),
    )


def _count_duplicate_keys(
    df: DataFrame, check: Unique, not_null_columns: list[str]
) -> DataFrame:
    """Report the uniqueness test, reusing its per-key counts for the not-null tests on ``not_null_columns``."""

    def count_by_key(keys: DataFrame, *partition_columns: str) -> DataFrame:
        return keys.groupBy(*check.columns, *partition_columns).agg(
            F.sum("_copies").alias("_copies")
        )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_copies"))), lit(0))

    colocate_by = PROFIT_CENTER if PROFIT_CENTER in check.columns else check.columns[0]
    unit_counts = df.select(*check.columns, lit(1).cast("bigint").alias("_copies"))
    key_counts = count_by_key(
        repartition_by_key(unit_counts, count_by_key, check.columns, colocate_by),
        PARTITION_ID,
    )

    label = check.label or ", ".join(check.columns)
    is_duplicate = col("_copies") > 1
    stack_values = [
        lit("unique"),
        lit(label),
        count_if(is_duplicate),
        count_rows_where(is_duplicate),
    ]
    for column in not_null_columns:
        null_count = count_rows_where(isnull(column))
        stack_values += [lit("not_null"), lit(column), null_count, null_count]
    report_rows = stack(lit(1 + len(not_null_columns)), *stack_values).alias(
        "test_name", "column_name", "failures", "failing_rows"
    )
    return key_counts.agg(lit(check.model).alias("model"), report_rows)
