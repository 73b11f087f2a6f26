"""Tests for the physical plan properties that the core jobs need in order to scale."""

import re

from ledgermill.operators import gold
from ledgermill.operators.rejects import get_rejected_rows
from ledgermill.operators.silver import clean_ledger_rows, filter_unmerged_rows
from ledgermill.queries.common import read_ledger, read_staged


def _get_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _get_plan_operators(df, capsys) -> list[str]:
    """Return the operator names in the main plan, from the root down to the scans."""
    return re.findall(r"(\w+)[ \w]* \(\d+\)", _get_plan(df, capsys).split("\n\n")[0])


def test_high_water_mark_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    batch_df = filter_unmerged_rows(
        read_staged(spark, small_dir), read_ledger(spark, small_dir)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(_ingested_at", _get_plan(batch_df, capsys)
    )


def test_summary_reads_five_columns_and_shuffles_once(spark, small_dir, capsys):
    summary_df = gold.budget_summary(read_ledger(spark, small_dir))
    assert (
        re.search(r"ReadSchema: struct<(.*)>", _get_plan(summary_df, capsys))[1].count(
            ":"
        )
        == 5
    )
    assert _get_plan_operators(summary_df, capsys).count("Exchange") == 1


def test_rejects_main_plan_has_no_join_or_shuffle(spark, small_dir, capsys):
    operators = _get_plan_operators(
        get_rejected_rows(read_staged(spark, small_dir)), capsys
    )
    assert set(operators) == {"AdaptiveSparkPlan", "Project", "Filter", "Scan"}


def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir, capsys):
    for ranked_df in (
        clean_ledger_rows(read_staged(spark, small_dir)),
        gold.top_accounts(read_ledger(spark, small_dir)),
    ):
        operators = _get_plan_operators(ranked_df, capsys)
        assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"
