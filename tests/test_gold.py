"""Edge case tests for the gold models, dashboard and data quality checks: gaps, zeros, ties and rounding."""

from pyspark.sql.functions import lit

from ledgermill.functions.amounts import percentage, total
from ledgermill.operators import dashboard, gold
from ledgermill.operators.quality import (
    NotNull,
    Unique,
    format_failed_tests,
    run_checks,
)
from ledgermill.plans.models import ANOMALIES
from ledgermill.schema import AMOUNT, COMPANY, MONTH
from ledgermill.session import ROWS_PER_TASK_SETTING
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    make_df_from_columns,
    make_ledger_df,
    make_ledger_row,
)
from tests.comparison import collect_records, values


def test_variance_skips_missing_months_and_has_null_pct_after_zero_total(spark):
    zero_sum_rows = [
        make_ledger_row(amount, account=str(amount)) for amount in (0.1, 0.2, -0.3)
    ]
    ledger_df = make_ledger_df(
        spark,
        [
            *zero_sum_rows,
            make_ledger_row(-8.0, month=FEBRUARY),
            make_ledger_row(-6.0, month=APRIL),
        ],
    )
    assert values(
        gold.month_over_month_variance(ledger_df),
        MONTH,
        "variance_amount",
        "variance_pct",
    ) == [
        (JANUARY, None, None),
        (FEBRUARY, -8.0, None),
        (APRIL, 2.0, 0.25),
    ]


def test_top_accounts_keeps_ties_at_cutoff_and_fails_uniqueness_check(spark):
    amounts_by_account = {"a": [9.0], "b": [0.1, -0.2], "c": [0.3], "d": [0.2]}
    rows = [
        make_ledger_row(amount, account=name, audit=str(amount))
        for name, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    top_df = gold.top_accounts(make_ledger_df(spark, rows), top=2)
    assert values(top_df, "rang") == [1, 2, 2]
    assert format_failed_tests(
        run_checks({"top": top_df}, [Unique("top", ("rang",))])
    ) == ["top: unique(rang) has 1 failures"]


def test_top_companies_breaks_ties_by_company_code(spark):
    spend = {"b": 5.0, "a": 5.0, "income": -90.0, "c": 7.0}
    summary_df = gold.budget_summary(
        make_ledger_df(
            spark, [make_ledger_row(spend[code], company=code) for code in spend]
        )
    )
    assert values(dashboard.top_companies(summary_df, top=3), "rang", COMPANY) == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_anomalies_are_sorted_by_descending_magnitude(spark):
    rows = [make_ledger_row(1.0, account=str(i)) for i in range(900)]
    ledger_df = make_ledger_df(
        spark,
        [*rows, make_ledger_row(8e6, account="x"), make_ledger_row(-9e6, account="y")],
    )
    assert [
        row[AMOUNT]
        for row in collect_records(ANOMALIES.presented(gold.anomalies(ledger_df)))
    ] == [-9e6, 8e6]


def test_percentages_round_half_away_from_zero(spark):
    counts_df = make_df_from_columns(
        spark, part=[1, 201, -201, 5], whole=[800, 20000, 20000, 0]
    )
    rates_df = counts_df.select(percentage("part", "whole", decimals=2).alias("rate"))
    assert values(rates_df, "rate") == [None, -1.01, 0.13, 1.01]


def test_totals_are_exact_to_three_decimals_and_preserve_tiny_and_huge_amounts(spark):
    cases = {
        "tenths": [0.1] * 10,
        "fine": [0.00025, 0.00025],
        "huge": [1e300, 1e300],
        "none": [None],
    }
    df = make_df_from_columns(
        spark,
        name=[name for name in cases for _ in cases[name]],
        amount=[amount for name in cases for amount in cases[name]],
    )
    totals = dict(
        values(df.groupBy("name").agg(total("amount").alias("total")), "name", "total")
    )
    assert totals == {"tenths": 1.0, "fine": 0.0005, "huge": 2e300, "none": None}


def test_all_checks_are_reported_when_some_fail(spark):
    df = make_df_from_columns(spark, a=[1, 1, 1, None, None, 2]).withColumn(
        "b", lit("x")
    )
    report_df = run_checks(
        {"rows": df}, [NotNull("rows", ("a", "b")), Unique("rows", ("a", "b"))]
    )
    assert values(report_df, "column_name", "failures", "failing_rows", "passed") == [
        ("a", 2, 2, False),
        ("a, b", 2, 5, False),
        ("b", 0, 0, True),
    ]


def test_checks_on_same_key_share_one_scan(spark, tmp_path, capsys):
    make_df_from_columns(spark, a=[1, 2], b="xy").write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    run_checks(
        {"rows": df}, [NotNull("rows", ("a", "b")), Unique("rows", ("a", "b"))]
    ).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_key_and_non_key_null_checks_are_reported_once_for_skewed_and_empty_input(
    spark, configure
):
    configure(ROWS_PER_TASK_SETTING, "20")
    df = make_df_from_columns(
        spark, a=[None] * 30 + [1, 2], b=[*"x" * 31, None], c=[None] * 3 + [1] * 29
    )
    checks = [
        Unique("rows", ("a", "b")),
        NotNull("rows", ("a", "c")),
        NotNull("rows", ("a",)),
        Unique("rows", ("a",)),
    ]
    expected = [
        ("not_null", "a", 30, 30),
        ("not_null", "c", 3, 3),
        ("unique", "a", 1, 30),
        ("unique", "a, b", 1, 30),
    ]

    def collect_check_results(model_df):
        return values(
            run_checks({"rows": model_df}, checks),
            "test_name",
            "column_name",
            "failures",
            "failing_rows",
        )

    assert collect_check_results(df) == expected
    assert collect_check_results(df.limit(0)) == [
        (test_name, column, 0, 0) for test_name, column, *_ in expected
    ]
