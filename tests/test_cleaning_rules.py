"""Tests for the bronze-to-ledger cleaning rules, using rows whose expected results can be verified by hand."""

import math
import statistics
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, format_string, translate

from ledgermill.analysis.clipping import clip_outliers
from ledgermill.functions.dates import parse_month_sql
from ledgermill.operators.outliers import Moments, collect_limit
from ledgermill.operators.rejects import get_rejected_rows
from ledgermill.operators.silver import clean_ledger_rows
from ledgermill.rules import Rules
from ledgermill.schema import ACCOUNT, AMOUNT, COST_CENTER, MONTH, PERIOD_TYPE
from tests.builders import bronze_row, make_baseline_rows, make_staged_df
from tests.comparison import values


def _collect_edge_case_values(df, *columns):
    return values(
        df.filter(f"NOT coalesce(startswith({ACCOUNT}, 'ordinary'), false)"), *columns
    )


def test_month_parser_requires_six_digits_and_valid_month(spark):
    valid = {
        "202602": date(2026, 2, 1),
        "000101": date(1, 1, 1),
        "999912": date(9999, 12, 1),
    }
    invalid = [
        None,
        "",
        "202613",
        "202600",
        "000012",
        "20262",
        "2026-2",
        " 20262",
        "20212 ",
        "+20212",
        "2026.1",
    ]
    staged_df = make_staged_df(
        spark, [bronze_row(month=text) for text in [*valid, *invalid, "２０２６０２"]]
    )
    assert dict(values(staged_df.dropna(subset=[MONTH]), "_raw_month", MONTH)) == valid
    assert staged_df.count() == len(valid) + len(invalid) + 1


def test_month_parser_matches_regex_on_signs_whitespace_and_digits(spark):
    text_col = translate(format_string("%06d", "id"), "3456789", " +-T.\t\x7f")
    input_df = spark.range(10**6).select(text_col.alias("text"))
    is_well_formed = col("text").rlike(r"^(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z")
    assert (
        input_df.filter(
            expr(parse_month_sql("text")).isNotNull() != is_well_formed
        ).take(3)
        == []
    )


def test_cost_center_equal_to_profit_center_maps_to_ncc(spark):
    cases = {
        "same": ("P1", "P1"),
        "case": ("p1", "P1"),
        "nulls": (None, None),
        "half": ("C1", None),
    }
    rows = [
        bronze_row(account=name, cost_center=cost_center, profit_center=profit_center)
        for name, (cost_center, profit_center) in cases.items()
    ]
    actual = dict(values(make_staged_df(spark, rows), ACCOUNT, COST_CENTER))
    assert actual == {"same": "NCC", "case": "p1", "nulls": None, "half": "C1"}


def test_outlier_limit_is_mean_plus_ten_sample_stddevs_of_finite_absolute_amounts(
    spark,
):
    staged_df = make_staged_df(
        spark, map(bronze_row, [1.0, -2.0, 9.0, None, math.nan, math.inf])
    )
    assert collect_limit(staged_df) == pytest.approx(
        4 + 10 * statistics.stdev([1, 2, 9])
    )


@given(st.lists(st.floats(0, 1e9), min_size=2))
def test_merged_moments_match_full_sample_statistics(abs_amounts):
    limit = sum((Moments(1, amount) for amount in abs_amounts), Moments()).limit()
    assert limit == pytest.approx(
        statistics.fmean(abs_amounts) + 10 * statistics.stdev(abs_amounts)
    )


def test_deduplication_orders_by_load_then_file_then_amount_then_period_type(spark):
    rows = [
        bronze_row(9.0, account="load", load=1, file="z"),
        bronze_row(1.0, account="load", load=2, file="a"),
        bronze_row(9.0, account="file", file="a"),
        bronze_row(2.0, account="file", file="b"),
        bronze_row(-9.0, account="amount"),
        bronze_row(3.0, account="amount"),
        bronze_row(4.0, account="type", period_type=None),
        bronze_row(4.0, account="type", period_type="A"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated = values(
            clean_ledger_rows(make_staged_df(spark, ordered_rows)), AMOUNT, PERIOD_TYPE
        )
        assert deduplicated == [(1.0, "MTH"), (2.0, "MTH"), (3.0, "MTH"), (4.0, "A")]


def test_keeps_older_version_when_latest_is_outlier(spark):
    staged_df = make_staged_df(
        spark,
        [*make_baseline_rows(), bronze_row(50.0, load=1), bronze_row(-1e15, load=2)],
    )
    assert _collect_edge_case_values(clean_ledger_rows(staged_df), AMOUNT) == [50.0]
    assert _collect_edge_case_values(
        get_rejected_rows(staged_df), "rejection_reason"
    ) == ["valeur aberrante (>10 écarts-types)"]


def test_nan_does_not_disable_outlier_rule(spark):
    invalid_rows = [
        bronze_row(amount, account=str(amount))
        for amount in (math.nan, -math.inf, 1e15)
    ]
    staged_df = make_staged_df(spark, make_baseline_rows() + invalid_rows)
    assert _collect_edge_case_values(clean_ledger_rows(staged_df), ACCOUNT) == []
    assert _collect_edge_case_values(
        get_rejected_rows(staged_df), "rejection_reason"
    ) == [
        "valeur aberrante (>10 écarts-types)",
        "valeur non finie",
        "valeur non finie",
    ]


def test_single_row_has_no_outlier_limit_and_is_neither_kept_nor_rejected(spark):
    staged_df = make_staged_df(spark, [bronze_row()])
    assert (
        clean_ledger_rows(staged_df).count()
        == get_rejected_rows(staged_df).count()
        == 0
    )


def test_identical_amounts_are_not_outliers(spark):
    assert (
        clean_ledger_rows(
            make_staged_df(spark, [bronze_row(0.1, account=str(i)) for i in range(70)])
        ).count()
        == 70
    )


def test_rejects_list_reasons_in_fixed_order_and_keep_duplicates(spark):
    invalid_row = bronze_row(math.nan, month="2026", audit=None, cost_center=None)
    valid_row = bronze_row(period_type=None, company="")
    reasons = "monthStartDate manquant/format invalide, costCenterKey manquant, auditTrackingCode manquant"
    rejected_df = get_rejected_rows(
        make_staged_df(spark, [invalid_row, invalid_row, valid_row])
    )
    assert (
        values(rejected_df, "rejection_reason") == [f"{reasons}, valeur non finie"] * 2
    )


def test_null_amount_is_added_to_rejects_only_when_configured(spark):
    staged_df = make_staged_df(spark, [*make_baseline_rows(5), bronze_row(None)])
    assert (
        _collect_edge_case_values(clean_ledger_rows(staged_df), AMOUNT)
        == _collect_edge_case_values(get_rejected_rows(staged_df), AMOUNT)
        == []
    )
    rejected_df = get_rejected_rows(staged_df, rules=Rules(reject_missing_amount=True))
    assert values(rejected_df, "rejection_reason") == ["valeur manquante"]


def test_incomplete_keys_raise_outlier_limit_for_rejects_but_not_ledger(spark):
    staged_df = make_staged_df(
        spark, [*make_baseline_rows(), bronze_row(1e6), bronze_row(1e15, company=None)]
    )
    assert _collect_edge_case_values(clean_ledger_rows(staged_df), AMOUNT) == []
    assert _collect_edge_case_values(get_rejected_rows(staged_df), AMOUNT) == [1e15]


def test_outlier_reason_includes_configured_stddev_multiplier(spark):
    staged_df = make_staged_df(spark, [*make_baseline_rows(20), bronze_row(1e6)])
    assert values(get_rejected_rows(staged_df, rules=Rules(3)), "rejection_reason") == [
        "valeur aberrante (>3 écarts-types)"
    ]


def test_iterative_clipping_removes_outliers_masked_by_larger_ones(spark):
    outliers = [-1e15, 1e13, 1e11, -1e9, 1e7, 1e5, 1e3]
    result = clip_outliers(
        make_staged_df(
            spark, [*make_baseline_rows(), bronze_row(0.0), *map(bronze_row, outliers)]
        )
    )
    assert values(result.removed, "round_no", AMOUNT) == list(
        enumerate(outliers, start=1)
    )
    assert values(result.report, "rows_in", "rows_removed") == [(201, 0)] + [
        (row_count, 1) for row_count in range(202, 209)
    ]


@pytest.mark.parametrize(
    "choices", [{"deviations": 0}, {"deviations": math.nan}, {"limit_scope": "weekly"}]
)
def test_invalid_rules_raise_value_error(choices):
    with pytest.raises(ValueError):
        Rules(**choices)
