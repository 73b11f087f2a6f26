"""Tests for ingesting export files into bronze. All files, including the malformed ones, are synthetic."""

import itertools
import math
from unittest import mock

import pytest

from ledgermill.cli import main
from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.ingestion import RawZone, ingest
from ledgermill.plans.layers import bronze_table, reject_table, silver_table
from ledgermill.plans.rejects import append_new_rejects
from ledgermill.plans.silver import merge_new_loads
from ledgermill.queries.revisions import unmerged_load_backlog
from ledgermill.schema import BRONZE_SCHEMA, SOURCE_FILE, INGESTED_AT
from ledgermill.sources.exports import read_exports
from ledgermill.sources.inputs import stream_parquet
from ledgermill.sources.stored_files import move_files
from ledgermill.streaming.ingestion import ingest_arriving_files
from ledgermill.streaming.ledger import clean_micro_batches
from ledgermill.streaming.runner import StreamRun
from tests.builders import (
    bronze_row,
    day,
    make_export_line,
    make_df,
    write_export,
    write_tables,
)
from tests.comparison import assert_same_rows, read_data_files, values
from tests.stops import Stopped, interrupt_after_renames


@pytest.fixture
def bronze(spark, tmp_path):
    return bronze_table(spark, f"{tmp_path}/bronze")


def test_malformed_lines_do_not_fail_load(spark, tmp_path):
    write_export(
        tmp_path / "plan.csv",
        make_export_line(month="ordinary", cost_center="00é "),
        "short\tC1",
        make_export_line(month="long") + "\textra",
        make_export_line(month="quoted", cost_center='"C\t1"'),
        'unclosed\t"C1\t5',
        make_export_line(month="empty", cost_center=""),
        "",
        " \t ",
    )
    assert values(
        read_exports(spark, str(tmp_path)), "raw_month", "raw_entity_org", "raw_value"
    ) == [
        ("empty", None, 10.0),
        ("long", "C1", 10.0),
        ("ordinary", "00é ", 10.0),
        ("quoted", "C\t1", 10.0),
        ("short", "C1", None),
        ("unclosed", "C1\t5", None),
    ]


def test_amounts_are_parsed_only_in_decimal_point_format(spark, tmp_path):
    valid_amounts = {
        " 12.5 ": 12.5,
        "-1e3": -1000.0,
        ".5": 0.5,
        "+7.": 7.0,
        "-Infinity": -math.inf,
    }
    expected = valid_amounts | dict.fromkeys(
        ["12,5", "1 000", "12d", "0x1p4", "inf", "-"]
    )
    write_export(
        tmp_path / "plan.csv",
        *[make_export_line(text, account=text) for text in expected],
    )
    assert (
        dict(values(read_exports(spark, str(tmp_path)), "raw_account", "raw_value"))
        == expected
    )


def test_ingest_appends_matching_files_and_preserves_earlier_loads(tmp_path, bronze):
    for name in ("a [1].csv", "b é+%20.csv", "c.CSV", "d.txt", "sub/e.csv"):
        write_export(tmp_path / "zone [x]" / "pending" / name, make_export_line())

    assert ingest(f"{tmp_path}/zone [x]/pending", bronze, day(1)) == 2
    assert ingest(f"{tmp_path}/zone [x]/pending/*.CSV", bronze, day(2)) == 1

    assert values(bronze.read(), INGESTED_AT, SOURCE_FILE, "_ingestion_job") == [
        (day(1), "pending/a [1].csv", "bronze_pl_ingestion"),
        (day(1), "pending/b é+%20.csv", "bronze_pl_ingestion"),
        (day(2), "pending/c.CSV", "bronze_pl_ingestion"),
    ]


@pytest.mark.parametrize("way", ["in place", "raw zone", "stream"])
def test_unusual_file_names_and_lines_are_ingested_without_data_loss(
    tmp_path, bronze, way
):
    pending_dir = tmp_path / "zone" / "pending"
    bom_month = "\xef\xbb\xbf202601"
    names = [".c.csv", "_b.csv", "_sub/d.csv", "plan 10:30.csv"]
    for name in names:
        write_export(pending_dir / name, make_export_line())
    edge_case_lines = [
        make_export_line(month=bom_month),
        "\x1a",
        "\x0c",
        "\x00\t\x00",
        make_export_line() + "\tx" * 270_000,
    ]
    write_export(
        pending_dir / "odd.csv",
        *edge_case_lines,
        make_export_line("7", month="windows") + "\r",
    )

    if way == "in place":
        ingest(str(pending_dir), bronze)
        names.remove("_sub/d.csv")
    elif way == "stream":
        ingest_arriving_files(
            str(pending_dir), bronze, StreamRun(f"{tmp_path}/checkpoint")
        ).awaitTermination()
    else:
        write_export(pending_dir / "_notes.txt", "no export")
        zone = RawZone(str(pending_dir.parent), bronze)
        zone.ingest()
        assert values(zone.loaded_files(), "file_name") == sorted(
            f"pending/{name}" for name in [*names, "odd.csv"]
        )
        assert all(
            (pending_dir.parent / name).is_file()
            for name in values(zone.loaded_files(), "final_name")
        )

    is_edge_case_file = f"{SOURCE_FILE} = 'pending/odd.csv'"
    assert values(bronze.read().filter(f"NOT {is_edge_case_file}"), SOURCE_FILE) == [
        f"pending/{name}" for name in names
    ]
    assert values(
        bronze.read().filter(is_edge_case_file), "raw_month", "raw_value"
    ) == [
        *[(control_char, None) for control_char in "\x00\x0c\x1a"],
        *[("202601", 10.0), ("windows", 7.0), (bom_month, 10.0)],
    ]


def test_default_load_time_is_consistent_so_merge_leaves_no_backlog(
    spark, tmp_path, bronze
):
    write_export(
        tmp_path / "pending" / "a.csv",
        make_export_line(),
        make_export_line(account="700"),
        make_export_line(company=""),
    )
    silver = silver_table(spark, f"{tmp_path}/silver")
    rejects = reject_table(spark, f"{tmp_path}/rejects")
    ingest(f"{tmp_path}/pending", bronze)
    merge_new_loads(stage_bronze(bronze.read()), silver)
    append_new_rejects(stage_bronze(bronze.read()), rejects)

    assert (
        unmerged_load_backlog(
            spark, {"budget_bronze": bronze.path, "budget_ledger": silver.path}
        ).count()
        == 0
    )
    staged_df = stage_bronze(stream_parquet(spark, bronze.path, BRONZE_SCHEMA))
    run = StreamRun(f"{tmp_path}/checkpoint")
    clean_micro_batches(staged_df, silver, rejects, run).awaitTermination()
    assert (silver.read().count(), rejects.read().count()) == (2, 1)


def test_external_bronze_table_can_be_appended_to_by_name_or_imported_unchanged(
    spark, tmp_path, bronze
):
    existing_df = make_df(
        spark,
        [bronze_row(math.nan, phase=None), *[bronze_row(load=2)] * 2],
        BRONZE_SCHEMA,
    )
    existing_df.write.partitionBy("raw_phase").saveAsTable(
        "foreign_bronze", path=f"{tmp_path}/foreign"
    )
    write_export(tmp_path / "pending" / "plan.csv", make_export_line("5", phase="RF1"))
    ingest_args = [
        "ingest",
        "--input-path",
        f"{tmp_path}/pending",
        "--load-time",
        "2026-01-04",
        "--output-table",
    ]

    main([*ingest_args, "foreign_bronze", "--by-name"])
    updated_df = spark.newSession().table("foreign_bronze").select(*existing_df.columns)
    assert_same_rows(updated_df.filter("NOT raw_phase <=> 'RF1'"), existing_df)
    assert values(updated_df.filter("raw_phase = 'RF1'"), "raw_value", INGESTED_AT) == [
        (5.0, day(3))
    ]

    main(
        [
            "import-bronze",
            "--bronze",
            f"{tmp_path}/foreign",
            "--output-table",
            bronze.path,
        ]
    )
    assert_same_rows(bronze.read(), updated_df)
    main([*ingest_args, bronze.path])
    assert bronze.read().count() == 5


def test_glob_pattern_supports_alternatives_and_ranges(spark, tmp_path):
    for name in ("a1.csv", "b2.CSV", "c3.txt", "d.csv", "e4.csv.bak"):
        write_export(tmp_path / "pending" / name, make_export_line())
    exports_df = read_exports(spark, f"{tmp_path}/pending", "*[0-9].{csv,CSV}")
    assert values(exports_df, SOURCE_FILE) == ["pending/a1.csv", "pending/b2.CSV"]


def test_empty_input_does_not_create_table(tmp_path, bronze):
    assert ingest(f"{tmp_path}/pending", bronze) == 0
    write_export(tmp_path / "pending" / "notes.txt", "no export")
    assert ingest(f"{tmp_path}/pending", bronze) == 0
    write_export(tmp_path / "pending" / "blank.csv", "", " ")
    assert ingest(f"{tmp_path}/pending", bronze) == 0
    assert not bronze.exists()


def test_raw_zone_ingests_each_file_exactly_once_after_any_interruption(
    spark, tmp_path
):
    for num_renames in itertools.count(1):
        zone_dir = tmp_path / str(num_renames) / "zone"
        bronze = bronze_table(spark, f"{tmp_path}/{num_renames}/bronze")
        for amount, name in enumerate(
            ["processing/a.csv", "pending/a.csv", "pending/sub/b.CSV", "pending/c.txt"]
        ):
            write_export(zone_dir / name, make_export_line(str(amount)))

        interrupted = interrupt_after_renames(
            num_renames, RawZone(str(zone_dir), bronze).ingest
        )
        RawZone(str(zone_dir), bronze).ingest()

        assert values(bronze.read(), "raw_value") == [
            0.0,
            1.0,
            2.0,
        ], f"stopped after {num_renames} moves"
        files = read_data_files(zone_dir)
        assert sorted(files) == [
            "pending/c.txt",
            "processed/a.csv",
            "processed/sub/b.CSV",
        ]
        assert files["processed/a.csv"].endswith(b"\t1\n")
        if not interrupted:
            break


@pytest.mark.parametrize(
    "finished_calls", [0, 1], ids=["while claiming", "while archiving"]
)
def test_raw_zone_recovers_from_partially_completed_file_moves(
    tmp_path, bronze, finished_calls
):
    zone_dir = tmp_path / "zone"
    call_counter = itertools.count()
    for amount, name in enumerate(
        ["processing/a.csv", "pending/a.csv", "pending/b.csv"]
    ):
        write_export(zone_dir / name, make_export_line(str(amount)))

    def move_with_partial_failure(moves_df, *folders):
        if next(call_counter) < finished_calls:
            return move_files(moves_df, *folders)
        move_files(moves_df.filter("endswith(target, 'a.csv')"), *folders)
        raise Stopped

    with mock.patch(
        "ledgermill.plans.ingestion.move_files", move_with_partial_failure
    ), pytest.raises(Stopped):
        RawZone(str(zone_dir), bronze).ingest()
    RawZone(str(zone_dir), bronze).ingest()

    assert values(bronze.read(), "raw_value") == [0.0, 1.0, 2.0]
    assert {
        name: content[-2:] for name, content in read_data_files(zone_dir).items()
    } == {
        "processed/a.csv": b"1\n",
        "processed/b.csv": b"2\n",
    }


def test_backlog_is_ingested_as_one_load_and_file_names_can_be_reused(tmp_path, bronze):
    zone = RawZone(f"{tmp_path}/zone", bronze)
    for name in ("pending/a.csv", "pending/b.csv", "processing/c.csv"):
        write_export(tmp_path / "zone" / name, make_export_line())
    assert (zone.ingest(day(1)), zone.ingest(day(2))) == (3, 0)
    assert len(list((tmp_path / "bronze").iterdir())) == 1

    write_export(tmp_path / "zone" / "pending" / "a.csv", make_export_line())
    assert zone.ingest(day(3)) == 1
    assert values(
        bronze.read().filter(f"{SOURCE_FILE} = 'pending/a.csv'"), INGESTED_AT
    ) == [day(1), day(3)]


def test_drop_repeats_removes_only_consecutive_duplicate_deliveries(tmp_path, bronze):
    row_a = {"amount": math.nan, "area": None, "company": "x"}
    row_b = {"amount": math.nan, "area": "x", "company": None}
    deliveries = {
        1: [row_a, row_a, row_b],
        2: [row_b, row_a, row_a],
        3: [row_a, row_b, row_b],
        4: [row_a, row_a, row_b],
    }
    rows = [
        bronze_row(load=load, **fields)
        for load, lines in deliveries.items()
        for fields in lines
    ]
    input_dir = write_tables(tmp_path / "inputs", budget_bronze=rows)
    main(
        [
            "drop-repeats",
            "--bronze",
            f"{input_dir}/budget_bronze.parquet",
            "--output-table",
            bronze.path,
        ]
    )
    assert (
        values(bronze.read(), INGESTED_AT) == [day(1)] * 3 + [day(3)] * 3 + [day(4)] * 3
    )
