"""Tests for streaming queries under restarts, mid-batch failures and out-of-order data."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.operators.staging import stage_bronze
from ledgermill.plans.layers import (
    bronze_table,
    reject_table,
    silver_table,
    summary_table,
)
from ledgermill.plans.rejects import append_new_rejects
from ledgermill.plans.silver import merge_new_loads
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.catalog import get_query_sql
from ledgermill.queries.streams import stream_batch_limit_upsert, stream_load_quality
from ledgermill.rules import Rules
from ledgermill.schema import ACCOUNT, AMOUNT, SOURCE_FILE, LEDGER_COLUMNS, INGESTED_AT
from ledgermill.sources.inputs import (
    BRONZE,
    INPUT_SCHEMAS,
    LEDGER,
    LISTING,
    NOTIFICATIONS,
    read_input,
    stream_input,
)
from ledgermill.streaming import ledger, loads, overdue, uploads
from ledgermill.streaming.ingestion import ingest_arriving_files
from ledgermill.streaming.runner import StreamRun, await_all
from tests.awkward_tables import make_edge_case_tables
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_arrow_table,
    bronze_row,
    day,
    make_export_line,
    listed,
    notification,
    make_baseline_rows,
    make_staged_df,
    write_export,
    write_tables,
)
from tests.comparison import assert_same_rows, read_data_files, run_sql, values
from tests.stops import tripwires
from tests.together import submit_for_selected_tests


class Feed:
    """Appends to input tables and runs streams over them. Each ``stream_*`` call starts a new query."""

    def __init__(self, spark, folder, standing_dir=None):
        self.spark = spark
        self.folder = folder
        self.standing_dir = standing_dir
        self.run = StreamRun(f"{folder}/checkpoint")

    def deliver(self, table, rows):
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[table]),
            table_dir / f"{len(os.listdir(table_dir))}.parquet",
        )

    def stream(self, table):
        return stream_input(self.spark, str(self.folder), table)

    def table(self, table_factory):
        return table_factory(self.spark, f"{self.folder}/{table_factory.__name__}")

    def _ledger_and_limit(self):
        silver = self.table(silver_table)
        if not silver.exists():
            silver.replace(read_input(self.spark, self.standing_dir, LEDGER))
        return silver, ledger.get_fixed_threshold(silver, self.run)

    def stream_silver_upsert(self):
        silver, threshold = self._ledger_and_limit()
        return (
            ledger.upsert_accepted_rows(
                stage_bronze(self.stream(BRONZE)), silver, threshold, self.run
            ),
            silver,
        )

    def stream_reject_archive(self):
        archive, (_, threshold) = self.table(reject_table), self._ledger_and_limit()
        return (
            ledger.archive_rejected_rows(
                stage_bronze(self.stream(BRONZE)), archive, threshold, self.run
            ),
            archive,
        )

    def stream_gold_summary(self):
        summary, (silver, threshold) = (
            self.table(summary_table),
            self._ledger_and_limit(),
        )
        return (
            ledger.upsert_and_refresh_summary(
                stage_bronze(self.stream(BRONZE)), silver, summary, threshold, self.run
            ),
            summary,
        )

    def stream_load_quality(self):
        metrics = self.table(loads.load_quality_table)
        return (
            loads.monitor_load_quality(
                stage_bronze(self.stream(BRONZE)), metrics, self.run
            ),
            metrics,
        )

    def stream_revision_alerts(self):
        last_two_loads = self.table(loads.last_two_loads_table)
        alerts = self.table(loads.alert_table)
        return (
            loads.monitor_revisions(
                stage_bronze(self.stream(BRONZE)), last_two_loads, alerts, self.run
            ),
            alerts,
        )

    def stream_route_notifications(self):
        queue = self.table(uploads.queue_table)
        unrouted_log = self.table(uploads.message_table)
        listing_df = read_input(self.spark, self.standing_dir, LISTING)
        return (
            uploads.queue_moves(
                self.stream(NOTIFICATIONS), listing_df, queue, unrouted_log, self.run
            ),
            queue,
        )

    def stream_unrouted_log(self):
        return self.stream_route_notifications()[0], self.table(uploads.message_table)

    def stream_hourly_arrivals(self):
        counts = self.table(uploads.hourly_table)
        return (
            uploads.count_hourly_arrivals(self.stream(NOTIFICATIONS), counts, self.run),
            counts,
        )

    def stream_upload_sessions(self):
        log = self.table(uploads.upload_table)
        sessions = self.table(uploads.session_table)
        return (
            uploads.track_upload_sessions(
                self.stream(NOTIFICATIONS), log, sessions, self.run
            ),
            sessions,
        )

    def stream_overdue_files(self):
        log = self.table(overdue.delivery_table)
        statuses = self.table(overdue.status_table)
        streams = self.stream(NOTIFICATIONS), self.stream(BRONZE)
        return overdue.track_overdue_files(*streams, log, statuses, self.run), statuses


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory):
    """Each stream's table after three deliveries, the second of which was stopped after its first commit."""
    rows_by_table = make_edge_case_tables()
    root = tmp_path_factory.mktemp("streams")

    def run_with_failure(name):
        (root / name).mkdir()
        harness = Feed(spark, root / name, awkward_dir)
        start_stream = getattr(harness, name)
        for batch_index in range(3):
            for table in (BRONZE, NOTIFICATIONS):
                harness.deliver(table, rows_by_table[table][batch_index::3])
            if batch_index == 1:
                failpoints.add(str(harness.folder))
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_stream()[0].awaitTermination()
            query, sink = start_stream()
            query.awaitTermination()
        return sink.read()

    with tripwires() as failpoints:
        yield from submit_for_selected_tests(request, run_with_failure, "name")


@pytest.mark.parametrize(
    "name", [name for name in vars(Feed) if name.startswith("stream_")]
)
def test_stream_output_matches_reference_sql_after_restart(
    interrupted, awkward_dir, name
):
    expected = run_sql(get_query_sql(name), awkward_dir)
    assert_same_rows(
        interrupted[(name,)].result().select(*expected.column_names), expected
    )


def _run_stream_batches(harness, start_stream, **rows_by_table):
    for table, rows in rows_by_table.items():
        harness.deliver(table, rows)
    query, sink = start_stream()
    query.awaitTermination()
    return sink.read()


def test_late_message_merges_sessions_across_month_boundary(spark, tmp_path):
    harness = Feed(spark, tmp_path)
    gap = timedelta(minutes=30)
    first_batch = [
        notification(1, "a.csv", at=day(31) - gap),
        notification(2, "b.csv", at=day(31) + gap),
    ]
    assert (
        _run_stream_batches(
            harness, harness.stream_upload_sessions, storage_notifications=first_batch
        ).count()
        == 2
    )
    merged_df = _run_stream_batches(
        harness,
        harness.stream_upload_sessions,
        storage_notifications=[notification(3, "a.csv", at=day(31))],
    )
    assert values(merged_df, "first_published", "nb_messages", "nb_files") == [
        (day(31) - gap, 3, 2)
    ]


def test_late_bronze_rows_clear_overdue_status(spark, tmp_path):
    harness = Feed(spark, tmp_path)
    harness.deliver(NOTIFICATIONS, [notification(1, "plan.csv", at=day(30.5))])
    row_by_status = {
        "open": bronze_row(load=30),
        "overdue": bronze_row(load=200),
        "on_time": bronze_row(load=31.5),
    }
    for status, row in row_by_status.items():
        assert values(
            _run_stream_batches(
                harness, harness.stream_overdue_files, budget_bronze=[row]
            ),
            "status",
        ) == [status]


def _corrupt_month_partitions(table_dir, *months):
    """Corrupt the files in the given month partitions so that any attempt to read them fails."""
    paths = [
        path for month in months for path in table_dir.glob(f"month={month}/*.parquet")
    ]
    assert paths
    for path in paths:
        path.write_text("no longer Parquet")


def test_late_message_recomputes_only_affected_session(spark, tmp_path):
    harness = Feed(spark, tmp_path)
    gap = timedelta(minutes=20)
    history = [notification(i, "a.csv", at=day(i)) for i in range(120)]
    _run_stream_batches(
        harness, harness.stream_upload_sessions, storage_notifications=history
    )
    march_files = {
        name: data
        for name, data in read_data_files(tmp_path / "session_table").items()
        if str(MARCH) in name
    }
    _corrupt_month_partitions(tmp_path / "upload_table", FEBRUARY, MARCH)

    batch = [
        notification(200, "b.csv", at=day(5) - gap),
        notification(201, "b.csv", at=day(119) + gap),
    ]
    sessions_df = _run_stream_batches(
        harness, harness.stream_upload_sessions, storage_notifications=batch
    )

    assert values(sessions_df.filter("nb_files = 2"), "first_published") == [
        day(5) - gap,
        day(119),
    ]
    assert (
        sessions_df.count() == 120
        and march_files
        and march_files.items() <= read_data_files(tmp_path / "session_table").items()
    )


def test_new_load_reads_only_recent_status_and_delivery_partitions(spark, tmp_path):
    harness = Feed(spark, tmp_path)
    harness.deliver(
        NOTIFICATIONS,
        [notification(i, "plan.csv", at=day(i + 0.5)) for i in range(111)],
    )
    _run_stream_batches(
        harness,
        harness.stream_overdue_files,
        budget_bronze=[bronze_row(load=i) for i in range(111)],
    )
    for table in ("status_table", "delivery_table"):
        _corrupt_month_partitions(tmp_path / table, JANUARY, FEBRUARY, MARCH)

    statuses_df = _run_stream_batches(
        harness, harness.stream_overdue_files, budget_bronze=[bronze_row(load=115)]
    )
    assert values(
        statuses_df.filter(f"month = '{APRIL}' AND status <> 'on_time'"),
        "message_id",
        "status",
    ) == [(110, "overdue")]


def test_new_moves_do_not_rewrite_unaffected_queue_files(spark, tmp_path):
    file_names = [f"{i}.csv" for i in range(300)]
    harness = Feed(
        spark,
        tmp_path,
        write_tables(tmp_path / "inputs", storage_objects=map(listed, file_names)),
    )
    _run_stream_batches(
        harness,
        harness.stream_route_notifications,
        storage_notifications=list(map(notification, range(250), file_names)),
    )
    files_before = read_data_files(tmp_path / "queue_table")

    batch = list(map(notification, range(1000, 1051), file_names[249:]))
    queue_df = _run_stream_batches(
        harness, harness.stream_route_notifications, storage_notifications=batch
    )

    assert queue_df.count() == 300 and values(
        queue_df.filter("nb_messages = 2"), "object_name"
    ) == ["249.csv"]
    assert (
        len(files_before.items() - read_data_files(tmp_path / "queue_table").items())
        == 1
    )


@pytest.mark.parametrize("partition_by", ["raw_phase", INGESTED_AT])
def test_partitioned_bronze_stream_matches_unpartitioned_input(
    spark, tmp_path, small_dir, partition_by
):
    bronze_df = read_input(spark, small_dir, BRONZE)
    sink = bronze_table(spark, f"{tmp_path}/copy")
    bronze_df.write.partitionBy(partition_by).parquet(f"{tmp_path}/{BRONZE}.parquet")
    harness = Feed(spark, tmp_path)
    harness.run.start(harness.stream(BRONZE), sink.append).awaitTermination()
    assert_same_rows(sink.read(), bronze_df)
    assert_same_rows(
        stream_load_quality(spark, str(tmp_path)),
        run_sql(get_query_sql("stream_load_quality"), small_dir),
    )


def test_stream_with_per_batch_thresholds_matches_incremental_runs(spark, tmp_path):
    harness = Feed(spark, tmp_path)
    sinks = harness.table(silver_table), harness.table(reject_table)
    batch_silver = silver_table(spark, f"{tmp_path}/merged")
    batch_archive = reject_table(spark, f"{tmp_path}/archive")
    bronze_rows = []
    for load, outlier in ((1, 1e15), (2, 1e6)):
        edge_case_rows = [
            bronze_row(amount, load=load) for amount in (outlier, None, float("inf"))
        ]
        rows = [
            *make_baseline_rows(load=load),
            *edge_case_rows,
            bronze_row(phase=None, load=load),
        ]
        harness.deliver(BRONZE, rows)
        ledger.clean_micro_batches(
            stage_bronze(harness.stream(BRONZE)), *sinks, harness.run
        ).awaitTermination()
        bronze_rows += rows
        merge_new_loads(make_staged_df(spark, bronze_rows), batch_silver)
        append_new_rejects(make_staged_df(spark, bronze_rows), batch_archive)

    assert_same_rows(
        sinks[0].read().select(*LEDGER_COLUMNS),
        batch_silver.read().select(*LEDGER_COLUMNS),
    )
    assert_same_rows(
        sinks[1].read().drop("_rejected_at"), batch_archive.read().drop("_rejected_at")
    )
    assert batch_archive.read().count() == 6


def test_single_batch_with_per_batch_thresholds_matches_merge_and_rejects_sql(
    spark, small_dir
):
    expected_sql = f"""
        SELECT 'silver' AS layer, {sql.COLUMNS}, NULL::VARCHAR AS rejection_reason FROM {sql.MERGED}
        UNION ALL SELECT 'rejects', {sql.COLUMNS}, rejection_reason FROM {sql.REJECTS}"""
    assert_same_rows(
        stream_batch_limit_upsert(spark, small_dir), run_sql(expected_sql, small_dir)
    )


def test_switching_from_batch_to_streaming_does_not_duplicate_rejects(spark, tmp_path):
    harness = Feed(spark, tmp_path)
    silver = harness.table(silver_table)
    archive = harness.table(reject_table)
    rows = [*make_baseline_rows(2, load=1), bronze_row(7.0, company=None, load=2)]
    merge_new_loads(make_staged_df(spark, rows), silver)
    append_new_rejects(make_staged_df(spark, rows), archive)

    harness.deliver(BRONZE, [*rows, bronze_row(8.0, company=None, load=3)])
    ledger.clean_micro_batches(
        stage_bronze(harness.stream(BRONZE)), silver, archive, harness.run
    ).awaitTermination()

    assert (silver.read().count(), values(archive.read(), AMOUNT)) == (2, [7.0, 8.0])


def test_single_row_is_deferred_to_next_batch_and_survives_restart(spark, tmp_path):
    harness = Feed(spark, tmp_path)
    silver = harness.table(silver_table)
    archive = harness.table(reject_table)

    def process_batch(*rows, rules=Rules()):
        harness.deliver(BRONZE, rows)
        ledger.clean_micro_batches(
            stage_bronze(harness.stream(BRONZE)), silver, archive, harness.run, rules
        ).awaitTermination()
        return values(
            silver.read().filter(f"{ACCOUNT} IN ('600', '700')"), AMOUNT
        ), values(archive.read(), AMOUNT)

    assert process_batch(bronze_row(3.0, load=1)) == ([], [])
    assert process_batch(bronze_row(4.0, load=2, account="700")) == ([3.0, 4.0], [])
    assert process_batch(bronze_row(1e9, load=3)) == ([3.0, 4.0], [])
    with tripwires() as failpoints, pytest.raises(StreamingQueryException):
        failpoints.add("waiting/_writes/ledger")
        process_batch(*make_baseline_rows(load=4))
    assert process_batch() == ([3.0, 4.0], [1e9])
    with pytest.raises(ValueError, match="limit scope"):
        process_batch(rules=Rules(limit_scope="history"))


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    bronze = bronze_table(spark, f"{tmp_path}/bronze")
    run = StreamRun(f"{tmp_path}/checkpoint")

    def ingest_pending_files():
        ingest_arriving_files(f"{tmp_path}/pending", bronze, run).awaitTermination()

    write_export(tmp_path / "pending" / "a.csv", make_export_line())
    write_export(tmp_path / "pending" / "notes.txt", make_export_line())
    with tripwires() as failpoints, pytest.raises(StreamingQueryException):
        failpoints.add(str(tmp_path))
        ingest_pending_files()
    write_export(tmp_path / "pending" / "old" / "copy.CSV", make_export_line())
    os.utime(tmp_path / "pending" / "old" / "copy.CSV", (1e9, 1e9))
    for _ in range(2):
        ingest_pending_files()
        assert values(bronze.read(), SOURCE_FILE) == [
            "pending/a.csv",
            "pending/old/copy.CSV",
        ]
    assert len(set(values(bronze.read(), INGESTED_AT))) == 2


def test_streams_sharing_a_sink_do_not_skip_batches_as_replays(spark, tmp_path):
    bronze = bronze_table(spark, f"{tmp_path}/bronze")
    for source in ("north", "south"):
        write_export(tmp_path / source / "a.csv", make_export_line())
        run = StreamRun(f"{tmp_path}/checkpoints").part(source)
        ingest_arriving_files(f"{tmp_path}/{source}", bronze, run).awaitTermination()
    assert values(bronze.read(), SOURCE_FILE) == ["north/a.csv", "south/a.csv"]


def test_await_all_stops_other_queries_when_one_fails(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    harness = Feed(spark, tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoints", every="1 second")
    harness.deliver(BRONZE, [bronze_row()])
    healthy_query = run.part("healthy").start(
        harness.stream(BRONZE), lambda batch_df, batch_id: None
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(
            [
                healthy_query,
                run.part("failing").start(harness.stream(BRONZE), fail_batch),
            ]
        )
    assert not healthy_query.isActive
