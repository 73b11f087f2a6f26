"""Tests for the jobs that maintain the silver ledger, reject archive and summary tables."""

import itertools
import random
from datetime import date
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgermill.operators.gold import budget_summary
from ledgermill.operators.silver import clean_ledger_rows
from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.layers import (
    bronze_table,
    reject_table,
    silver_table,
    summary_table,
)
from ledgermill.plans.rejects import append_new_rejects
from ledgermill.plans.silver import (
    backfill_months,
    merge_new_loads,
    rebuild,
    rewrite_layout,
    replay_loads,
)
from ledgermill.plans.summary import merge_and_refresh
from ledgermill.rules import Rules
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    BRONZE_SCHEMA,
    LEDGER_CLUSTERING,
    LEDGER_COLUMNS,
    LEDGER_KEY,
    INGESTED_AT,
    MONTH,
)
from ledgermill.session import ROWS_PER_TASK_SETTING
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    bronze_row,
    day,
    make_df,
    make_ledger_df,
    make_ledger_row,
    make_baseline_rows,
    make_staged_df,
)
from tests.comparison import assert_same_rows, read_data_files, values
from tests.stops import Stopped, interrupt_after_renames, stop_when


@pytest.fixture
def silver(spark, tmp_path):
    """Return a silver table with amounts 1, 2 and 3 for January, February and March."""
    table = silver_table(spark, f"{tmp_path}/silver")
    months = (JANUARY, FEBRUARY, MARCH)
    table.replace(
        make_ledger_df(
            spark,
            [make_ledger_row(float(month.month), month=month) for month in months],
        )
    )
    return table


def _read_monthly_amounts(table) -> list[tuple]:
    return values(table.read().filter(f"{ACCOUNT} = '600'"), MONTH, AMOUNT)


def test_merge_upserts_rows_and_skips_unaffected_partitions(spark, tmp_path, silver):
    march_files = read_data_files(tmp_path / "silver" / f"{MONTH}={MARCH}")
    rows = [
        bronze_row(11.0),
        bronze_row(12.0, month="202602", account="new"),
        bronze_row(13.0, month="202603", load=0),
        bronze_row(14.0, month="202604"),
    ]

    months = merge_new_loads(make_staged_df(spark, rows), silver)

    assert months == ["2026-01-01", "2026-02-01", "2026-04-01"]
    processed_at = dict(values(silver.read(), AMOUNT, "_silver_processed_at"))
    assert sorted(processed_at) == [2.0, 3.0, 11.0, 12.0, 14.0]
    assert (
        processed_at[2.0]
        == processed_at[3.0]
        == day(0)
        != processed_at[11.0]
        == processed_at[12.0]
        == processed_at[14.0]
    )
    assert (
        march_files
        and read_data_files(tmp_path / "silver" / f"{MONTH}={MARCH}") == march_files
    )
    assert merge_new_loads(make_staged_df(spark, rows), silver) == []


@pytest.fixture
def ranged(spark, tmp_path, configure):
    """Return a single-month, multi-file silver table with amount 1 for each of 400 profit centres."""
    configure("spark.sql.files.maxRecordsPerFile", "50")
    table = silver_table(spark, f"{tmp_path}/silver")
    table.replace(
        make_ledger_df(
            spark, [make_ledger_row(1.0, profit_center=f"P{i:03d}") for i in range(400)]
        )
    )
    return table


def _make_small_batch(spark):
    return make_staged_df(
        spark,
        [
            bronze_row(2.0, profit_center="P200", account=str(600 + n))
            for n in range(12)
        ],
    )


def test_small_batch_rewrites_one_file_with_one_shuffle(spark, tmp_path, ranged):
    files_before = read_data_files(tmp_path / "silver")
    with mock.patch.object(
        ranged, "_write_in_order", wraps=ranged._write_in_order
    ) as write_spy:
        merge_new_loads(_make_small_batch(spark), ranged)

    assert (
        len(files_before) > 4
        and len(files_before.items() - read_data_files(tmp_path / "silver").items())
        == 1
    )
    assert values(ranged.read(), AMOUNT) == [1.0] * 399 + [2.0] * 12
    plan = write_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_file_swap_is_atomic_when_merge_is_interrupted(spark, ranged):
    for rename_count in itertools.count(1):
        rows = [
            bronze_row(rename_count + 1.0, profit_center=center, load=rename_count)
            for center in ("P000", "P399")
        ]
        merge = partial(merge_new_loads, make_staged_df(spark, rows), ranged)
        interrupted = interrupt_after_renames(rename_count, merge)
        merge()
        assert values(ranged.read(), AMOUNT) == [1.0] * 398 + [rename_count + 1.0] * 2
        if not interrupted:
            break


def test_high_water_mark_is_stored_on_write_and_recomputed_after_backfill(
    spark, silver
):
    merge_new_loads(make_staged_df(spark, make_baseline_rows(2, load=7)), silver)
    with mock.patch(
        "ledgermill.sources.tables.high_water_mark",
        side_effect=AssertionError("the table was scanned"),
    ):
        assert silver_table(spark, silver.path).newest_load() == day(7)
    backfill_months(
        make_staged_df(spark, make_baseline_rows(2, load=-3)), silver, JANUARY, JANUARY
    )
    assert silver.newest_load() == day(0)


def test_merge_advances_high_water_mark_without_scanning_output(spark, silver):
    rejected_rows = [
        bronze_row(company=None, load=8),
        bronze_row(None, load=8),
        bronze_row(1e15, load=9),
    ]
    with mock.patch.object(
        silver, "_scan", side_effect=AssertionError("the new files were read back")
    ):
        for rows in (make_baseline_rows(load=7) * 2 + rejected_rows, []):
            merge_new_loads(make_staged_df(spark, rows), silver)
            assert silver.newest_load() == day(7)


def test_rows_discarded_by_upsert_do_not_change_high_water_mark(spark, silver):
    older_df, newer_df = (
        make_ledger_df(spark, [make_ledger_row(0.5, load=load)]) for load in (-1, 5)
    )
    silver.upsert(older_df, LEDGER_KEY, precedence=[INGESTED_AT])
    silver.upsert(newer_df, LEDGER_KEY, precedence=[AMOUNT])
    silver.upsert(newer_df, LEDGER_KEY, keep=col(AMOUNT) > 1)
    assert silver.newest_load() == day(0)


def test_merge_samples_before_filtering_and_detects_hot_key(spark, silver, configure):
    configure(ROWS_PER_TASK_SETTING, "100")
    hot_key_rows = [bronze_row(float(i % 97)) for i in range(300)]
    staged_df = make_staged_df(
        spark,
        [
            *hot_key_rows,
            *make_baseline_rows() * 2,
            bronze_row(month="2026"),
            bronze_row(float("nan")),
        ],
    )
    with (
        mock.patch.object(
            type(staged_df), "sample", autospec=True, side_effect=type(staged_df).sample
        ) as sample_spy,
        mock.patch.object(silver, "upsert", wraps=silver.upsert) as upsert_spy,
    ):
        merge_new_loads(staged_df, silver)

    sample_input_df, upsert_input_df = (
        spy.call_args.args[0] for spy in (sample_spy, upsert_spy)
    )
    assert sample_input_df.count() == staged_df.count()
    assert "Union" in upsert_input_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(
        silver.read_partitions([str(JANUARY)]).select(*LEDGER_COLUMNS),
        clean_ledger_rows(staged_df),
    )


def test_merge_skips_files_from_older_loads(spark, tmp_path, silver):
    bronze = bronze_table(spark, f"{tmp_path}/bronze")
    bronze.append_load(make_df(spark, [bronze_row(load=0)], BRONZE_SCHEMA))
    (merged_file,) = (tmp_path / "bronze").rglob("*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    merged_file.write_text("no longer Parquet")
    bronze.append(
        make_df(
            spark, [bronze_row(11.0), bronze_row(12.0, month="202602")], BRONZE_SCHEMA
        )
    )

    merge_new_loads(stage_bronze(bronze.read()), silver)

    assert values(silver.read(), AMOUNT, INGESTED_AT) == [
        (3.0, day(0)),
        (11.0, day(1)),
        (12.0, day(1)),
    ]


def test_merge_skips_partition_receiving_only_outliers(spark, silver):
    rows = [*make_baseline_rows(), bronze_row(1e15, month="202602")]
    assert merge_new_loads(make_staged_df(spark, rows), silver) == ["2026-01-01"]


def test_merge_interrupted_between_partitions_loses_no_data(spark, silver):
    staged_df = make_staged_df(
        spark, [bronze_row(11.0), bronze_row(12.0, month="202602")]
    )
    with (
        stop_when(lambda target: target.endswith(f"/silver/{MONTH}={JANUARY}")),
        pytest.raises(Stopped),
    ):
        merge_new_loads(staged_df, silver)
    merge_new_loads(staged_df, silver_table(spark, silver.path))
    assert _read_monthly_amounts(silver) == [
        (JANUARY, 11.0),
        (FEBRUARY, 12.0),
        (MARCH, 3.0),
    ]


@pytest.mark.parametrize("scope, kept", [("batch", 1e15), ("history", 1.0)])
def test_only_history_scope_detects_outlier_in_small_batch(spark, silver, scope, kept):
    staged_df = make_staged_df(
        spark,
        [
            *make_baseline_rows(load=0),
            bronze_row(1e15),
            bronze_row(5.0, account="small"),
        ],
    )
    merge_new_loads(staged_df, silver, Rules(limit_scope=scope))
    assert _read_monthly_amounts(silver)[0] == (JANUARY, kept)


def test_replay_matches_one_incremental_merge_per_load(spark, tmp_path):
    loads = [
        [*make_baseline_rows(load=1), bronze_row(1e9, load=1)],
        [bronze_row(1e8, account="waits for a large load", load=2)],
        make_baseline_rows(load=3, month="202602"),
        [bronze_row(1e8, account="waits for a single row", load=4)],
        [bronze_row(7.0, load=5)],
        [bronze_row(8.0, load=6)],
    ]
    incremental = silver_table(spark, f"{tmp_path}/stepwise")
    replayed = silver_table(spark, f"{tmp_path}/replayed")
    bronze_rows = []
    for load in loads:
        bronze_rows += load
        merge_new_loads(make_staged_df(spark, bronze_rows), incremental)

    replay_loads(make_staged_df(spark, bronze_rows), replayed)

    assert_same_rows(
        replayed.read().select(*LEDGER_COLUMNS),
        incremental.read().select(*LEDGER_COLUMNS),
    )
    non_baseline_df = replayed.read().filter(f"NOT startswith({ACCOUNT}, 'ordinary')")
    assert values(non_baseline_df, ACCOUNT, AMOUNT) == [
        ("600", 7.0),
        ("waits for a single row", 1e8),
    ]


def test_backfill_overwrites_only_requested_months(spark, silver):
    rows = [
        bronze_row(float(month), month=month, load=-5)
        for month in ("202512", "202601", "202603", "202604")
    ]
    months = backfill_months(
        make_staged_df(spark, rows), silver, date(2025, 12, 1), FEBRUARY
    )
    assert months == ["2025-12-01", "2026-01-01", "2026-02-01"]
    assert _read_monthly_amounts(silver) == [
        (date(2025, 12, 1), 202512.0),
        (JANUARY, 202601.0),
        (MARCH, 3.0),
    ]
    with pytest.raises(ValueError):
        backfill_months(make_staged_df(spark, rows), silver, APRIL, MARCH)


def test_rebuild_replaces_existing_ledger_and_handles_hot_key(spark, silver):
    rows = [
        bronze_row(float(i % 97), month="202604", load=i % 3) for i in range(30_000)
    ]
    staged_df = make_staged_df(spark, rows + make_baseline_rows(month="202604"))
    rebuild(staged_df, silver)
    assert _read_monthly_amounts(silver) == [(APRIL, 96.0)]
    assert_same_rows(
        silver.read().select(*LEDGER_COLUMNS), clean_ledger_rows(staged_df)
    )


def test_partition_files_are_range_clustered_by_company_and_profit_center(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        bronze_row(
            company=rng.choice("aaaabcdefg"),
            profit_center=rng.choice("pppq"),
            account=str(i),
        )
        for i in range(4000)
    ]
    rebuilt = silver_table(spark, f"{tmp_path}/rebuilt")
    copied = silver_table(spark, f"{tmp_path}/copied")
    rebuild(make_staged_df(spark, rows), rebuilt)
    rewrite_layout(rebuilt.read().repartition(3), copied)

    for name in ("rebuilt", "copied"):
        files = [
            pq.ParquetFile(path).read(LEDGER_CLUSTERING)
            for path in (tmp_path / name).glob("*/*.parquet")
        ]
        keys_per_file = sorted(
            [
                tuple(row[column] for column in LEDGER_CLUSTERING)
                for row in f.to_pylist()
            ]
            for f in files
        )
        keys_in_file_order = [key for file_keys in keys_per_file for key in file_keys]
        assert len(keys_in_file_order) == len(rows) and keys_in_file_order == sorted(
            keys_in_file_order
        )
        assert max(map(len, keys_per_file)) < len(rows) / 4


def test_reject_archive_includes_clean_load_in_next_outlier_limit(spark, tmp_path):
    archive = reject_table(spark, f"{tmp_path}/rejects")
    bronze_rows = [bronze_row(1.0, company=None, load=1), *make_baseline_rows(load=2)]
    append_new_rejects(make_staged_df(spark, bronze_rows), archive)
    first_batch_files = read_data_files(tmp_path / "rejects")

    for _ in range(2):
        append_new_rejects(
            make_staged_df(spark, [*bronze_rows, bronze_row(1e9, load=3)]), archive
        )

    assert values(archive.read().dropna(subset=["_rejected_at"]), AMOUNT) == [1.0, 1e9]
    assert first_batch_files.items() <= read_data_files(tmp_path / "rejects").items()


def test_retry_refreshes_summary_when_interrupted_after_merge(spark, tmp_path, silver):
    summary = summary_table(spark, f"{tmp_path}/summary")
    summary.replace(budget_summary(silver.read()))
    march_files = read_data_files(tmp_path / "summary" / f"{MONTH}={MARCH}")
    staged_df = make_staged_df(
        spark, [bronze_row(11.0), bronze_row(14.0, month="202604")]
    )

    with stop_when(lambda target: "/silver/done/" in target), pytest.raises(Stopped):
        merge_and_refresh(staged_df, silver, summary, "monday")

    assert merge_and_refresh(staged_df, silver, summary, "monday") == [
        "2026-01-01",
        "2026-04-01",
    ]
    assert_same_rows(summary.read(), budget_summary(silver.read()))
    assert (
        march_files
        and read_data_files(tmp_path / "summary" / f"{MONTH}={MARCH}") == march_files
    )
