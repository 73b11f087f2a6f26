"""Tests that large inputs are sorted and grouped in tasks of bounded size without changing the results."""

import re
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgermill.operators.keys import PARTITION_ID, repartition_by_key
from ledgermill.operators.silver import clean_ledger_rows, filter_valid_rows
from ledgermill.plans.layers import bronze_table, silver_table
from ledgermill.plans.silver import merge_new_loads, rebuild
from ledgermill.queries.catalog import QUERIES, get_query_sql
from ledgermill.schema import BRONZE_SCHEMA, LEDGER_KEY
from ledgermill.session import ROWS_PER_TASK_SETTING
from tests.builders import (
    bronze_row,
    make_df,
    make_ledger_df,
    make_ledger_row,
    make_baseline_rows,
    make_staged_df,
)
from tests.comparison import assert_same_rows, run_sql, values
from tests.together import submit_for_selected_tests

ROWS_PER_TASK = 100
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

KEY_SHUFFLE_QUERIES = [
    "staged_quality_tests",
    "gold_quality_kpi",
    "silver_month_backfill",
    "extreme_total_isolation",
    "unmerged_load_backlog",
    "duplicate_key_diagnosis",
    "gold_summary_incremental_refresh",
    "silver_full_refresh",
    "silver_history_limit_merge",
    "silver_incremental_merge",
    "stream_batch_limit_upsert",
    "stream_gold_summary",
    "stream_silver_upsert",
    "transform_run",
    "layer_reconciliation",
    "silver_load_replay",
]


def create_small_task_session(spark):
    """Create a session with a low rows-per-task setting and a single shuffle partition by default."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def submit_queries_with_small_tasks(request, spark, queries, input_dir):
    """Fixture helper that yields futures of each selected query's result and largest requested partition count."""
    max_partitions = Counter()
    dataframe_cls = type(spark.range(0))

    def track_partition_count(repartition_method):
        def wrapper(df, num_partitions_or_col, *cols):
            if isinstance(num_partitions_or_col, int):
                name = df.sparkSession.conf.get("tests.query", None)
                max_partitions[name] = max(max_partitions[name], num_partitions_or_col)
            return repartition_method(df, num_partitions_or_col, *cols)

        return wrapper

    def run_query(name):
        session = create_small_task_session(spark)
        session.conf.set("tests.query", name)
        return queries[name](session, input_dir).toArrow(), max_partitions[name]

    patched_methods = {
        name: track_partition_count(getattr(dataframe_cls, name))
        for name in ("repartition", "repartitionByRange")
    }
    with mock.patch.multiple(dataframe_cls, **patched_methods):
        yield from submit_for_selected_tests(request, run_query, "name")


def _get_max_rows_per_task(df) -> int:
    return max(
        Counter(values(df.withColumn("task", spark_partition_id()), "task")).values()
    )


def _get_max_rows_written_per_task(table_dir) -> int:
    task_row_counts = Counter()
    for path in table_dir.rglob("*.parquet"):
        task_row_counts[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(task_row_counts.values())


def test_deduplication_shuffles_into_bounded_tasks_before_sorting(spark, capsys):
    rows = make_baseline_rows(600) + make_baseline_rows(300, load=2)
    cleaned_df = clean_ledger_rows(
        make_staged_df(create_small_task_session(spark), rows)
    )
    cleaned_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert not re.search("Sort|Aggregate", pre_shuffle_plan)
    assert _get_max_rows_per_task(cleaned_df) <= ROWS_PER_TASK
    assert_same_rows(cleaned_df, clean_ledger_rows(make_staged_df(spark, rows)))


def test_repartition_reduces_hot_keys_splits_large_groups_and_colocates_small_groups(
    spark,
):
    small_group_rows = [
        row
        for profit_center in (None, *"abcdefgh")
        for row in make_baseline_rows(5, profit_center=profit_center)
    ]
    rows = (
        [bronze_row(float(i % 97)) for i in range(500)]
        + make_baseline_rows(400)
        + small_group_rows
    )
    staged_df = make_staged_df(create_small_task_session(spark), rows)
    repartitioned_df = repartition_by_key(
        staged_df.select(*LEDGER_KEY), lambda hot_key_df: hot_key_df.distinct()
    )
    assert Counter(Counter(values(repartitioned_df, PARTITION_ID)).values()) == {
        1: 401,
        5: 9,
    }
    assert _get_max_rows_per_task(repartitioned_df) <= ROWS_PER_TASK
    assert_same_rows(
        clean_ledger_rows(staged_df),
        filter_valid_rows(make_staged_df(spark, [bronze_row(96.0), *rows[500:]])),
    )


def test_ledger_replace_rebuild_and_merge_write_in_bounded_tasks(spark, tmp_path):
    session = create_small_task_session(spark)
    silver = silver_table(session, f"{tmp_path}/silver")
    for write in (
        lambda: silver.replace(
            make_ledger_df(
                session, [make_ledger_row(account=str(i)) for i in range(600)]
            )
        ),
        lambda: rebuild(make_staged_df(session, make_baseline_rows(600)), silver),
        lambda: merge_new_loads(
            make_staged_df(session, make_baseline_rows(2, load=2)), silver
        ),
    ):
        write()
        assert silver.read().count() == 600
        assert _get_max_rows_written_per_task(tmp_path / "silver") < 2 * ROWS_PER_TASK


def test_append_with_few_loads_uses_concurrent_writers_without_changing_session_conf(
    spark, tmp_path
):
    session = create_small_task_session(spark)
    df = make_df(
        session, [bronze_row(float(i), load=i % 3) for i in range(300)], BRONZE_SCHEMA
    )
    bronze = bronze_table(session, f"{tmp_path}/bronze")
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        bronze.append(df)
    writer_conf = write_spy.call_args.args[0]._spark.conf
    assert int(writer_conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 3 and writer_conf.get(
        ROWS_PER_TASK_SETTING
    ) == str(ROWS_PER_TASK)
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert_same_rows(bronze.read(), df)


def test_append_succeeds_when_session_conf_has_application_level_settings(
    spark, tmp_path
):
    session = create_small_task_session(spark)
    # Mimic how SparkSession.builder applies its options to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", f"{tmp_path}/checkpoints"
    )
    bronze = bronze_table(session, f"{tmp_path}/bronze")
    bronze.append(make_df(session, make_baseline_rows(3), BRONZE_SCHEMA))
    assert bronze.read().count() == 3


def test_append_with_many_loads_writes_in_bounded_tasks(spark, tmp_path):
    session = create_small_task_session(spark)
    df = make_df(
        session,
        [bronze_row(float(i), load=min(i, 40)) for i in range(600)],
        BRONZE_SCHEMA,
    )
    bronze = bronze_table(session, f"{tmp_path}/bronze")
    bronze.append(df.coalesce(1))
    assert _get_max_rows_written_per_task(tmp_path / "bronze") < 2 * ROWS_PER_TASK
    assert_same_rows(bronze.read(), df)


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    yield from submit_queries_with_small_tasks(request, spark, QUERIES, awkward_dir)


@pytest.mark.parametrize("name", KEY_SHUFFLE_QUERIES)
def test_query_scales_partition_count_without_changing_results(
    spark, awkward_dir, results, name
):
    actual, num_partitions = results[(name,)].result()
    assert_same_rows(
        actual,
        (
            run_sql(get_query_sql(name), awkward_dir)
            if get_query_sql(name)
            else QUERIES[name](spark, awkward_dir)
        ),
    )
    assert num_partitions > 1
