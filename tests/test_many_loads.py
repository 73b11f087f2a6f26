"""Tests for jobs that depend on load order, at the load counts that streaming ingestion produces."""

import random
import statistics
from bisect import bisect_left

import pytest

from ledgermill.analysis.revisions import compute_budget_as_of_loads
from ledgermill.analysis.sketches import (
    KEY_SKETCH_SCHEMA,
    estimate_key_growth,
    sketch_new_loads,
)
from ledgermill.operators.arrivals import with_next_load
from ledgermill.operators.replay import with_run_limits
from ledgermill.schema import SOURCE_FILE, INGESTED_AT
from ledgermill.sources.tables import AppendTable
from tests.builders import bronze_row, make_df_from_columns, day, make_staged_df
from tests.comparison import values


def test_single_row_load_is_grouped_with_next_load_across_days(spark):
    rng = random.Random(0)
    row_counts = [1, 1, 1, *rng.choices([1, 1, 1, 2, 5], k=600), 2, 1]
    loads = {
        i / 3: [rng.uniform(-900, 900) for _ in range(count)]
        for i, count in enumerate(row_counts)
    }
    expected, run_loads = dict.fromkeys(map(day, loads)), []
    for load in loads:
        run_loads.append(load)
        if (
            len(
                abs_amounts := [
                    abs(amount) for run_load in run_loads for amount in loads[run_load]
                ]
            )
            > 1
        ):
            expected |= dict.fromkeys(
                map(day, run_loads),
                statistics.mean(abs_amounts) + 10 * statistics.stdev(abs_amounts),
            )
            run_loads = []
    staged_df = make_staged_df(
        spark,
        [bronze_row(amount, load=load) for load in loads for amount in loads[load]],
    )
    assert dict(
        values(with_run_limits(staged_df), INGESTED_AT, "run_limit")
    ) == pytest.approx(expected)


def test_run_limit_equals_amount_when_constant_across_loads(spark):
    staged_df = make_staged_df(
        spark, [bronze_row(0.7, load=1), *[bronze_row(0.7, load=2)] * 2]
    )
    assert values(with_run_limits(staged_df), "run_limit") == [0.7] * 3


def test_as_of_budget_carries_amount_forward_across_thousands_of_loads(spark):
    revised_rows = [bronze_row(float(i), load=i / 8) for i in range(2100)]
    as_of_df = compute_budget_as_of_loads(
        make_staged_df(
            spark, [bronze_row(0.5, load=0, account="steady"), *revised_rows]
        )
    )
    assert values(as_of_df, "as_of", "nb_keys", "total_value") == [
        (day(n / 8), 2, n + 0.5) for n in range(2100)
    ]


def test_distinct_key_estimate_accumulates_across_loads_and_days(spark, tmp_path):
    staged_df = make_staged_df(
        spark, [bronze_row(load=i * 0.375, account=str(i // 2)) for i in range(120)]
    )
    sketches = sketch_new_loads(
        staged_df, AppendTable(spark, f"{tmp_path}/sketches", KEY_SKETCH_SCHEMA)
    )
    assert values(estimate_key_growth(sketches), INGESTED_AT, "cumulative_keys") == [
        (day(n * 0.375), n // 2 + 1) for n in range(120)
    ]


def test_each_notification_matches_next_load_of_same_file(spark):
    rng = random.Random(1)
    load_times = sorted(day(rng.expovariate(1)) for _ in range(500))
    notifications = [
        ("often.csv", ts)
        for ts in [*load_times[::50], *[day(rng.uniform(-1, 9)) for _ in range(500)]]
    ]
    notifications.append(("never.csv", day(0)))
    notifications_df = make_df_from_columns(
        spark,
        destination=[name for name, _ in notifications],
        publish_time=[ts for _, ts in notifications],
    )
    result_df = with_next_load(
        notifications_df,
        make_df_from_columns(
            spark,
            **{SOURCE_FILE: ["often.csv"] * len(load_times), INGESTED_AT: load_times},
        ),
    )
    next_load_times = [*load_times, None]
    assert values(result_df, "destination", "publish_time", "next_load") == [
        (
            name,
            ts,
            (
                next_load_times[bisect_left(load_times, ts)]
                if name == "often.csv"
                else None
            ),
        )
        for name, ts in sorted(notifications)
    ]
