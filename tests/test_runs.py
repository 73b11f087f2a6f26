"""End-to-end tests for model ordering, target isolation, retries, restarts, the quality gate and the CLI."""

from unittest import mock

import pytest

from ledgermill.cli import main
from ledgermill.plans.daily import run_daily
from ledgermill.plans.layers import bronze_table
from ledgermill.plans.models import ANOMALIES, MARTS, QUALITY_KPI, REJECTS, SILVER
from ledgermill.plans.serving import build_catalog_manifest
from ledgermill.plans.transform import (
    TransformError,
    build_manifest,
    model_table,
    run_transform,
)
from ledgermill.plans.warehouse import PRODUCTION, VALIDATION, Warehouse
from ledgermill.rules import Rules
from ledgermill.schema import AMOUNT, BRONZE_SCHEMA
from ledgermill.sources.tables import Table
from tests.builders import (
    MARCH,
    bronze_row,
    day,
    make_export_line,
    make_df,
    make_ledger_df,
    make_ledger_row,
    listed,
    notification,
    make_baseline_rows,
    write_export,
    write_tables,
)
from tests.comparison import read_data_files, values
from tests.stops import Stopped, stop_when, tripwires

_ROW_COUNT_COLUMNS = ("total_bronze", "total_silver_valide", "total_rejets")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def bronze(spark, tmp_path):
    return bronze_table(spark, f"{tmp_path}/bronze")


@pytest.fixture
def pending(tmp_path):
    """Return a directory with one export containing two valid rows and one with no company."""
    lines = [
        make_export_line("5"),
        make_export_line("-7", account="700"),
        make_export_line("9", company=""),
    ]
    write_export(tmp_path / "zone" / "pending" / "plan.csv", *lines)
    return tmp_path / "zone" / "pending"


def test_only_isolated_target_overrides_model_namespace():
    assert [PRODUCTION.namespace_for(namespace) for namespace in (" own ", None)] == [
        "own",
        "finances_objective_r",
    ]
    assert [VALIDATION.namespace_for(namespace) for namespace in ("own", None)] == [
        "ci_validation"
    ] * 2


def test_production_target_rejects_empty_run(warehouse, bronze):
    with pytest.raises(ValueError, match="isolated"):
        run_transform(warehouse, bronze.read(), empty=True)


def test_model_failure_skips_only_downstream_models(spark, warehouse):
    with mock.patch(
        "ledgermill.plans.transform.rebuild_archive", side_effect=OSError("disk full")
    ):
        with pytest.raises(TransformError) as exc_info:
            run_transform(
                warehouse,
                make_df(spark, make_baseline_rows(5), BRONZE_SCHEMA),
                full_refresh=True,
            )
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        [REJECTS.name],
        [QUALITY_KPI.name],
    )
    assert [mart for mart in MARTS if not model_table(warehouse, mart).exists()] == [
        QUALITY_KPI
    ]


def test_transform_is_skipped_when_ingestion_fails_twice(pending, bronze, warehouse):
    with mock.patch(
        "ledgermill.plans.daily.ingest", side_effect=OSError("store is down")
    ) as ingest_mock:
        with pytest.raises(OSError):
            run_daily(str(pending), bronze, warehouse, day(1))
    assert ingest_mock.call_count == 2 and warehouse.tables() == {}


def test_stage_retry_after_commit_is_idempotent(tmp_path, pending, bronze, warehouse):
    with tripwires() as pending_faults:
        pending_faults.update(
            f"_writes/{table}" for table in ("bronze", "silver", "rejects")
        )
        outcome = run_daily(str(pending), bronze, warehouse, day(1))
    assert not pending_faults
    assert (outcome.status, outcome.report.count()) == ("passed", 19)
    assert values(model_table(warehouse, QUALITY_KPI).read(), *_ROW_COUNT_COLUMNS) == [
        (3, 2, 1)
    ]


def test_restart_does_not_recompute_limit_from_outlier_only_load(
    spark, tmp_path, bronze, warehouse
):
    bronze.append(make_df(spark, make_baseline_rows(900), BRONZE_SCHEMA))
    write_export(
        tmp_path / "pending" / "absurd.csv",
        make_export_line("1e15"),
        make_export_line("-1e15", account="700"),
    )

    with stop_when(lambda target: "/silver/done/" in target), pytest.raises(
        (Stopped, TransformError)
    ):
        run_daily(f"{tmp_path}/pending", bronze, warehouse, day(2), retries=0)
    run_daily(f"{tmp_path}/pending", bronze, warehouse, day(2), stop_after="gold")

    assert values(model_table(warehouse, QUALITY_KPI).read(), *_ROW_COUNT_COLUMNS) == [
        (902, 900, 2)
    ]


def test_daily_run_recovers_from_two_interruptions(spark, pending, bronze, warehouse):
    for stop_after in ("ingest", "silver", "tests"):
        reopened = bronze_table(spark, bronze.path), Warehouse(spark, warehouse.root)
        outcome = run_daily(str(pending), *reopened, day(1), stop_after=stop_after)
        assert (outcome is None) == (stop_after != "tests")
    assert outcome.status == "passed"
    assert values(model_table(warehouse, QUALITY_KPI).read(), *_ROW_COUNT_COLUMNS) == [
        (3, 2, 1)
    ]


def test_each_run_refreshes_catalog_for_new_sessions(spark, bronze, warehouse):
    for load, months in ((1, ["202601"]), (2, ["202601", "202603"])):
        rows = [
            row
            for month in months
            for row in make_baseline_rows(2, month=month, load=load)
        ]
        bronze.append(make_df(spark, rows, BRONZE_SCHEMA))
        run_transform(warehouse, bronze, full_refresh=load == 1)
    manifest_df = build_catalog_manifest(spark.newSession(), PRODUCTION)
    assert dict(
        values(
            manifest_df.filter(f"last_month = '{MARCH}' AND nb_months = 2"),
            "model",
            "row_count",
        )
    ) == {
        "staging": 6,
        "silver": 4,
        "gold_budget_summary": 2,
        "gold_month_over_month_variance": 2,
        "gold_profit_center_breakdown": 2,
    }
    assert manifest_df.count() == 9

    spark.sql("DROP TABLE finances_objective_r.silver")
    main(["register", "--warehouse", warehouse.root])
    assert spark.table("finances_objective_r.silver").count() == 4


def test_declare_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="managed"):
        Table(spark, f"{tmp_path}/other", "id bigint").declare("default.owned")
    assert spark.table("owned").count() == 3


def test_warehouses_with_same_directory_name_have_separate_staging_views(
    spark, tmp_path
):
    north, south = (
        Warehouse(spark, f"{tmp_path}/{region}/warehouse")
        for region in ("north", "south")
    )
    for count, warehouse in enumerate((north, south), start=1):
        run_transform(
            warehouse, make_df(spark, make_baseline_rows(count), BRONZE_SCHEMA), only=[]
        )
    assert [
        values(build_manifest(warehouse), "row_count") for warehouse in (north, south)
    ] == [[1], [2]]


def test_anomalies_model_uses_configured_stddev_multiplier(spark, warehouse):
    amounts = [*[1.0] * 20, 50.0]
    ledger_df = make_ledger_df(
        spark,
        [make_ledger_row(amount, account=str(i)) for i, amount in enumerate(amounts)],
    )
    model_table(warehouse, SILVER).replace(ledger_df)
    for num_stddevs, expected in ((10, []), (3, [50.0])):
        outputs = run_transform(
            warehouse,
            make_df(spark, [], BRONZE_SCHEMA),
            only=[ANOMALIES],
            rules=Rules(num_stddevs),
        )
        assert values(outputs[ANOMALIES.name], AMOUNT) == expected


def test_from_uploads_processes_accepted_files_once_and_leaves_others(
    spark, tmp_path, bronze, warehouse
):
    for name in ("sub/_a.CSV", "unannounced.csv", "notes.txt", "../outside.csv"):
        write_export(
            tmp_path / "landing" / name,
            make_export_line("5"),
            make_export_line("-7", account="700"),
        )
    object_names = ["sub/_a.CSV", "notes.txt", "gone.csv", "../outside.csv"]
    messages = [
        *map(notification, range(4), object_names),
        notification(9, "sub/_a.CSV", bucket="other"),
    ]
    input_dir = write_tables(tmp_path / "inputs", storage_notifications=messages)
    command = [
        *[
            "from-uploads",
            "--notifications",
            f"{input_dir}/storage_notifications.parquet",
        ],
        *[
            "--landing-folder",
            f"{tmp_path}/landing",
            "--raw-zone",
            f"{tmp_path}/zone",
            "--bronze",
            bronze.path,
        ],
        *[
            "--warehouse",
            warehouse.root,
            "--run-time",
            "2026-01-02",
            "--output",
            f"{tmp_path}/panels",
        ],
    ]
    for refused_ids in ([1, 2, 3, 9], [0, 1, 2, 3, 9]):
        assert main(command) == 0
        assert (
            values(
                Table(spark, warehouse.table_path("refused_messages")).read(),
                "message_id",
            )
            == refused_ids
        )
        assert values(
            Table(spark, f"{tmp_path}/panels").read(),
            "panel",
            "label",
            "total_value",
            "rang",
        ) == [
            ("company", "0001", -2.0, 1),
            ("month", "2026-01", -2.0, None),
            ("total", "all", -2.0, None),
        ]
    assert values(bronze.read(), "_source_file") == ["pending/sub/_a.CSV"] * 2
    assert sorted(read_data_files(tmp_path / "landing")) == [
        "notes.txt",
        "unannounced.csv",
    ]
    assert (tmp_path / "zone" / "processed" / "sub" / "_a.CSV").exists() and (
        tmp_path / "outside.csv"
    ).exists()


def test_cli_builds_and_validates_warehouse_from_exports(
    spark, tmp_path, pending, warehouse, capsys
):
    warehouse_args = ["--warehouse", warehouse.root]
    layer_args = ["--bronze", f"{tmp_path}/bronze", *warehouse_args]
    raw_zone_args = ["--input-path", str(pending.parent), "--move-files"]
    assert main(["daily", *raw_zone_args, "--run-time", "2026-01-02", *layer_args]) == 0
    assert list(read_data_files(pending.parent)) == ["processed/plan.csv"]

    production_files = read_data_files(tmp_path / "warehouse")
    assert (
        main(["transform", *layer_args, "--target", "ci", "--empty"])
        == main(["test", *warehouse_args, "--target", "ci"])
        == 0
    )
    files_after = read_data_files(tmp_path / "warehouse")
    assert {
        path: files_after[path]
        for path in files_after
        if not path.startswith("ci_validation/")
    } == production_files

    write_export(
        pending / "tie.csv", make_export_line("7"), make_export_line("1", account="800")
    )
    main(
        [
            "ingest",
            "--input-path",
            str(pending),
            "--output-table",
            f"{tmp_path}/bronze",
            "--load-time",
            "2026-01-03",
        ]
    )
    main(["transform", *layer_args])
    assert main(["test", *warehouse_args]) == 1
    assert "gold_top_accounts: unique(rang) has 1 failures" in capsys.readouterr().out
    assert values(
        Table(spark, warehouse.table_path("run_status")).read(), "status"
    ) == ["failed"]

    statement = "SELECT sum(total_value) AS total, (SELECT count(*) FROM staging) AS staged FROM gold_top_accounts"
    main(
        [
            "sql",
            statement,
            *warehouse_args,
            "--table",
            f"budget_bronze={tmp_path}/bronze",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert values(Table(spark, f"{tmp_path}/answer").read(), "total", "staged") == [
        (1.0, 5)
    ]
    main(["dashboard", *warehouse_args])
    assert "total_spend" in capsys.readouterr().out


def test_stream_commands_populate_silver_and_reject_archive(
    tmp_path, pending, bronze, warehouse
):
    layer_args = ["--bronze", bronze.path, "--warehouse", warehouse.root]
    ingest_args = ["--input-path", str(pending), "--output-table", bronze.path]
    main(["stream-ingest", *ingest_args, "--checkpoint", f"{tmp_path}/a"])
    main(["stream-clean", *layer_args, "--checkpoint", f"{tmp_path}/b"])
    assert values(model_table(warehouse, SILVER).read(), AMOUNT) == [-7.0, 5.0]
    assert values(model_table(warehouse, REJECTS).read(), AMOUNT) == [9.0]


def test_stream_route_and_monitor_commands_populate_output_tables(
    spark, tmp_path, bronze
):
    bronze.append(
        make_df(
            spark, [bronze_row(1.0, load=1), bronze_row(2.0, load=2)], BRONZE_SCHEMA
        )
    )
    tables = {
        "storage_notifications": [notification(1, "plan.csv")],
        "storage_objects": [listed("plan.csv")],
    }
    input_dir = write_tables(tmp_path / "inputs", **tables)
    notification_args = [
        "--notifications",
        f"{input_dir}/storage_notifications.parquet",
    ]
    route_args = [
        "--moves",
        f"{tmp_path}/out/moves",
        "--refusals",
        f"{tmp_path}/refusals",
        "--checkpoint",
        f"{tmp_path}/a",
    ]
    monitor_args = ["--output-dir", f"{tmp_path}/out", "--checkpoint", f"{tmp_path}/b"]

    main(
        [
            "stream-route",
            *notification_args,
            "--listing",
            f"{input_dir}/storage_objects.parquet",
            *route_args,
        ]
    )
    main(["stream-monitor", *notification_args, "--bronze", bronze.path, *monitor_args])

    table_names = (
        "moves",
        "load_quality",
        "revision_alerts",
        "hourly_arrivals",
        "upload_sessions",
        "overdue_files",
    )
    assert [
        spark.read.parquet(f"{tmp_path}/out/{name}").count() for name in table_names
    ] == [1, 2, 1, 1, 1, 1]


def test_imported_ledger_supports_maintenance_queries_and_catalog_reads(
    spark, tmp_path, bronze, warehouse
):
    input_dir = write_tables(
        tmp_path / "inputs",
        budget_ledger=[make_ledger_row(1.0), make_ledger_row(9.0, month=MARCH)],
    )
    bronze.append(
        make_df(
            spark, [bronze_row(2.0), bronze_row(3.0, month="202602")], BRONZE_SCHEMA
        )
    )
    warehouse_args = ["--warehouse", warehouse.root]
    silver = model_table(warehouse, SILVER)
    main(
        [
            "import-ledger",
            "--ledger",
            f"{input_dir}/budget_ledger.parquet",
            *warehouse_args,
        ]
    )

    table_args = [
        "--table",
        f"budget_bronze={bronze.path}",
        "--table",
        f"budget_ledger={silver.path}",
    ]
    main(["query", "merge_change_feed", *table_args, "--output", f"{tmp_path}/feed"])
    assert values(Table(spark, f"{tmp_path}/feed").read(), "change_type") == [
        "insert",
        "update",
    ]

    main(["replay", "--bronze", bronze.path, *warehouse_args])
    main(
        [
            "backfill",
            "--bronze",
            bronze.path,
            *warehouse_args,
            "--first",
            "2026-03",
            "--last",
            "2026-03",
        ]
    )
    main(
        [
            "transform",
            "--bronze",
            bronze.path,
            *warehouse_args,
            "--select",
            "gold_top_accounts",
            "rejects",
        ]
    )
    assert values(spark.table("finances_objective_r.silver"), AMOUNT) == [2.0, 3.0]
    assert values(spark.table("mart_gold.gold_top_accounts"), "total_value") == [5.0]
    assert spark.table("finances_objective_r.rejects").count() == 0


def test_full_refresh_aborts_when_bronze_table_is_missing(tmp_path, warehouse):
    with pytest.raises(SystemExit, match="no bronze table"):
        main(
            [
                "transform",
                "--bronze",
                f"{tmp_path}/bronce",
                "--warehouse",
                warehouse.root,
                "--full-refresh",
            ]
        )
