"""Command-line interface with one subcommand per job. The exit status is 1 when a data test fails."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermill.arguments import (
    ARGUMENTS,
    OUTPUT_ARGS,
    RULE_ARGS,
    STREAM_ARGS,
    UPLOAD_ARGS,
    WAREHOUSE_ARGS,
)
from ledgermill.functions.object_names import RAW_ZONE_BUCKET
from ledgermill.operators import dashboard
from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.cleanup import drop_duplicate_deliveries
from ledgermill.plans.daily import run_daily
from ledgermill.plans.ingestion import RawZone, ingest, ingest_to_catalog_table
from ledgermill.plans.layers import bronze_table
from ledgermill.plans.models import MODELS, REJECTS, SILVER, SUMMARY
from ledgermill.plans.quality_gate import QualityGateResult, run_quality_gate
from ledgermill.plans.routing import plan_moves
from ledgermill.plans.serving import register_tables, register_views
from ledgermill.plans.silver import backfill_months, rewrite_layout, replay_loads
from ledgermill.plans.transform import register_staging_view, model_table, run_transform
from ledgermill.plans.uploads import run_from_uploads
from ledgermill.plans.warehouse import TARGETS, Warehouse
from ledgermill.queries.catalog import QUERIES
from ledgermill.rules import Rules
from ledgermill.schema import (
    BRONZE_SCHEMA,
    LISTING_SCHEMA,
    NOTIFICATION_SCHEMA,
    SILVER_SCHEMA,
)
from ledgermill.session import build_session
from ledgermill.sources.inputs import (
    EXPORT_LINES,
    INPUT_SCHEMAS,
    LISTING,
    input_path,
    read_parquet,
    stream_parquet,
)
from ledgermill.sources.inventory import list_objects, read_lines
from ledgermill.sources.tables import Table
from ledgermill.streaming.ingestion import ingest_arriving_files
from ledgermill.streaming.ledger import clean_micro_batches
from ledgermill.streaming.monitors import start_monitors
from ledgermill.streaming.runner import StreamRun, await_all
from ledgermill.streaming.uploads import message_table, queue_moves, queue_table

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command("inventory", "--raw-zone", "--landing", "--output-dir")
def _inventory(spark: SparkSession, options: Options) -> None:
    """Write the bucket listing and the lines of the raw-zone files as query input tables."""
    buckets = dict(options.landing or ()) | {RAW_ZONE_BUCKET: options.raw_zone}
    Table(spark, input_path(options.output_dir, LISTING)).replace(
        list_objects(spark, buckets)
    )
    Table(spark, input_path(options.output_dir, EXPORT_LINES)).replace(
        read_lines(spark, options.raw_zone)
    )


@_command("route", "--notifications", "--listing", "--moves", "--refusals")
def _route(spark: SparkSession, options: Options) -> None:
    """Decide which uploads move to the raw zone."""
    decisions = plan_moves(
        read_parquet(spark, options.notifications, NOTIFICATION_SCHEMA),
        read_parquet(spark, options.listing, LISTING_SCHEMA),
        Table(spark, options.moves),
        Table(spark, options.refusals),
    )
    decisions.groupBy("decision").count().orderBy("decision").show()


@_command(
    "ingest",
    "--input-path",
    "--output-table",
    "--by-name",
    "--move-files",
    "--load-time",
)
def _ingest(spark: SparkSession, options: Options) -> None:
    """Append export files to bronze."""
    if options.by_name and options.move_files:
        raise SystemExit(
            "--move-files needs a table that records its loads; take this one over with import-bronze"
        )
    if options.by_name:
        row_count = ingest_to_catalog_table(
            spark, options.input_path, options.output_table, options.load_time
        )
    elif options.move_files:
        row_count = RawZone(
            options.input_path, bronze_table(spark, options.output_table)
        ).ingest(options.load_time)
    else:
        row_count = ingest(
            options.input_path,
            bronze_table(spark, options.output_table),
            options.load_time,
        )
    print(f"{row_count} rows loaded")


@_command(
    "transform",
    "--bronze",
    "--by-name",
    *WAREHOUSE_ARGS,
    "--full-refresh",
    "--empty",
    "--select",
    *RULE_ARGS,
)
def _transform(spark: SparkSession, options: Options) -> None:
    """Build the ledger, the reject archive and the gold tables from bronze."""
    run_transform(
        _build_warehouse(spark, options),
        options.bronze if options.by_name else _get_bronze_table(spark, options),
        full_refresh=options.full_refresh,
        empty=options.empty,
        only=options.select and [MODELS[name] for name in options.select],
        rules=_build_rules(options),
    )


@_command("test", *WAREHOUSE_ARGS)
def _test(spark: SparkSession, options: Options) -> int:
    """Run the data tests on the stored models."""
    return _exit_status(run_quality_gate(_build_warehouse(spark, options)))


@_command(
    "daily",
    "--input-path",
    "--move-files",
    "--bronze",
    *WAREHOUSE_ARGS,
    "--run-time",
    *RULE_ARGS,
)
def _daily(spark: SparkSession, options: Options) -> int:
    """Ingest, transform and test in a single resumable run."""
    gate_result = run_daily(
        options.input_path,
        bronze_table(spark, options.bronze),
        _build_warehouse(spark, options),
        options.run_time,
        move_files=options.move_files,
        rules=_build_rules(options),
    )
    return _exit_status(gate_result)


@_command(
    "from-uploads",
    "--notifications",
    *UPLOAD_ARGS,
    "--bronze",
    *WAREHOUSE_ARGS,
    "--run-time",
    *RULE_ARGS,
    *OUTPUT_ARGS,
)
def _from_uploads(spark: SparkSession, options: Options) -> int:
    """Move the uploads named in notifications to the raw zone, run the daily pipeline and output dashboard metrics."""
    dashboard_metrics, gate_result = run_from_uploads(
        read_parquet(spark, options.notifications, NOTIFICATION_SCHEMA),
        options.landing_folder,
        options.raw_zone,
        bronze_table(spark, options.bronze),
        _build_warehouse(spark, options),
        options.run_time,
        _build_rules(options),
    )
    _write_or_show(dashboard_metrics, options)
    return _exit_status(gate_result)


@_command("replay", "--bronze", *WAREHOUSE_ARGS, "--deviations")
def _replay(spark: SparkSession, options: Options) -> None:
    """Replay missed loads into the ledger, each with its own outlier threshold."""
    staged = stage_bronze(_get_bronze_table(spark, options).read())
    silver = model_table(_build_warehouse(spark, options), SILVER)
    months = replay_loads(staged, silver, Rules(options.deviations))
    print(f"{len(months)} months rewritten")


@_command("backfill", "--bronze", *WAREHOUSE_ARGS, "--first", "--last", "--deviations")
def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill a range of ledger months from bronze."""
    staged = stage_bronze(_get_bronze_table(spark, options).read())
    silver = model_table(_build_warehouse(spark, options), SILVER)
    months = backfill_months(
        staged, silver, options.first, options.last, Rules(options.deviations)
    )
    print(f"{len(months)} months rewritten")


@_command("import-ledger", "--ledger", *WAREHOUSE_ARGS)
def _import_ledger(spark: SparkSession, options: Options) -> None:
    """Import an existing ledger into the warehouse, partition and cluster it, and validate its row counts."""
    rewrite_layout(
        read_parquet(spark, options.ledger, SILVER_SCHEMA),
        model_table(_build_warehouse(spark, options), SILVER),
    )


@_command("import-bronze", "--bronze", "--by-name", "--output-table")
def _import_bronze(spark: SparkSession, options: Options) -> None:
    """Copy an externally written bronze table, rows unchanged, into a new table that tracks its loads."""
    target_table = bronze_table(spark, options.output_table)
    if target_table.exists():
        raise SystemExit(f"there already is a table at {target_table.path}")
    source_df = (
        spark.table(options.bronze)
        if options.by_name
        else read_parquet(spark, options.bronze, BRONZE_SCHEMA)
    )
    target_table.append(source_df.select(*BRONZE_SCHEMA.names))
    print(f"{target_table.read().count()} rows imported")


@_command("drop-repeats", "--bronze", "--output-table")
def _drop_duplicate_loads(spark: SparkSession, options: Options) -> None:
    """Write a deduplicated bronze table that excludes files reloaded unchanged."""
    bronze = _get_bronze_table(spark, options).read()
    target_table = bronze_table(spark, options.output_table)
    deliveries = drop_duplicate_deliveries(bronze, target_table)
    print(f"{deliveries.filter('is_repeat').count()} repeated deliveries left out")


@_command(
    "stream-route",
    "--notifications",
    "--listing",
    "--moves",
    "--refusals",
    "--checkpoint",
)
def _stream_route(spark: SparkSession, options: Options) -> None:
    """Process notifications received since the last run and enqueue one move per upload."""
    queue_moves(
        stream_parquet(spark, options.notifications, NOTIFICATION_SCHEMA),
        read_parquet(spark, options.listing, LISTING_SCHEMA),
        queue_table(spark, options.moves),
        message_table(spark, options.refusals),
        StreamRun(options.checkpoint),
    ).awaitTermination()


@_command("stream-ingest", "--input-path", "--output-table", *STREAM_ARGS)
def _stream_ingest(spark: SparkSession, options: Options) -> None:
    """Append each export file to bronze exactly once as it arrives in a folder."""
    stream_run = StreamRun(options.checkpoint, options.every)
    ingest_arriving_files(
        options.input_path, bronze_table(spark, options.output_table), stream_run
    ).awaitTermination()


@_command(
    "stream-clean",
    "--bronze",
    *WAREHOUSE_ARGS,
    *STREAM_ARGS,
    "--deviations",
    "--reject-missing-amount",
)
def _stream_clean(spark: SparkSession, options: Options) -> None:
    """Merge new bronze rows into the ledger and the reject archive as they are written."""
    warehouse = _build_warehouse(spark, options)
    register_staging_view(warehouse, _get_bronze_table(spark, options))
    clean_micro_batches(
        stage_bronze(stream_parquet(spark, options.bronze, BRONZE_SCHEMA)),
        model_table(warehouse, SILVER),
        model_table(warehouse, REJECTS),
        StreamRun(options.checkpoint, options.every),
        Rules(options.deviations, reject_missing_amount=options.reject_missing_amount),
    ).awaitTermination()


@_command("stream-monitor", "--bronze", "--notifications", "--output-dir", *STREAM_ARGS)
def _stream_monitor(spark: SparkSession, options: Options) -> None:
    """Maintain tables of load quality, large revisions, hourly arrivals, upload bursts and overdue files."""
    bronze = stream_parquet(spark, options.bronze, BRONZE_SCHEMA)
    notifications = stream_parquet(spark, options.notifications, NOTIFICATION_SCHEMA)
    stream_run = StreamRun(options.checkpoint, options.every)
    await_all(start_monitors(bronze, notifications, options.output_dir, stream_run))


@_command("register", *WAREHOUSE_ARGS)
def _register(spark: SparkSession, options: Options) -> None:
    """Register the stored models in a catalog other than the one they were built with."""
    print("\n".join(register_tables(_build_warehouse(spark, options))))


@_command("dashboard", *WAREHOUSE_ARGS, "--show")
def _dashboard(spark: SparkSession, options: Options) -> None:
    """Show the total budget, its monthly trend and the top companies from the stored summary."""
    summary = model_table(_build_warehouse(spark, options), SUMMARY).read()
    for build_report in (
        dashboard.total_budget,
        dashboard.monthly_trend,
        dashboard.top_companies,
    ):
        build_report(summary).show(options.show, truncate=False)


@_command("sql", "statement", *WAREHOUSE_ARGS, "--table", *OUTPUT_ARGS)
def _sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement on the stored models and any named input tables. Passing bronze adds the staging view."""
    register_views(_build_warehouse(spark, options), dict(options.table or ()))
    _write_or_show(spark.sql(options.statement), options)


@_command("query", "name", "--data-dir", "--table", *OUTPUT_ARGS)
def _query(spark: SparkSession, options: Options) -> None:
    """Run a named report on the input tables, or dry-run a job on copies of them."""
    default_paths = {
        table: input_path(options.data_dir, table)
        for table in INPUT_SCHEMAS
        if options.data_dir
    }
    _write_or_show(
        QUERIES[options.name](spark, default_paths | dict(options.table or ())), options
    )


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, TARGETS[options.target])


def _build_rules(options: Options) -> Rules:
    return Rules(options.deviations, options.limit_scope, options.reject_missing_amount)


def _get_bronze_table(spark: SparkSession, options: Options) -> Table:
    bronze = bronze_table(spark, options.bronze)
    # A mistyped path would read as an empty table, and a full refresh would then empty the ledger.
    if not bronze.exists():
        raise SystemExit(f"there is no bronze table at {bronze.path}")
    return bronze


def _exit_status(gate_result: QualityGateResult) -> int:
    print("\n".join([*gate_result.failures, f"data tests {gate_result.status}"]))
    return 1 if gate_result.failures else 0


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        Table(result.sparkSession, options.output).replace(result)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    query_descriptions = [
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    ]
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_descriptions])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, in the active Spark session if there is one, and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgermill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"ledgermill {options.command}"
    )
    return options.run(spark, options) or 0
