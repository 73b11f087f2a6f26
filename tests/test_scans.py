"""Tests that large tables are scanned in small splits, limiting the shuffle data each task buffers."""

import re
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgermill.plans.layers import bronze_table, silver_table
from ledgermill.queries.catalog import QUERIES, get_query_sql
from ledgermill.schema import BRONZE_SCHEMA, LEDGER_KEY
from ledgermill.session import ROWS_PER_TASK_SETTING
from ledgermill.sources.inputs import (
    BRONZE,
    INPUT_SCHEMAS,
    LEDGER,
    input_path,
    read_input,
)
from tests.builders import bronze_row, make_df, make_ledger_df, make_ledger_row
from tests.comparison import assert_same_rows, run_sql
from tests.together import submit_for_selected_tests

TABLE_ROWS, FILES, TASK_ROWS = 16_000, 16, 2_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def create_large_split_session(spark):
    """Create a session in which a plain Spark scan would read an entire table in one task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(TASK_ROWS))
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def write_large_tables(spark, data_dir) -> str:
    """Write the input tables. Bronze and the ledger span several splits and share half of their keys."""
    row_ids = range(TABLE_ROWS)
    large_dfs = {
        BRONZE: make_df(
            spark, [bronze_row(i / 7, account=str(i)) for i in row_ids], BRONZE_SCHEMA
        ),
        LEDGER: make_ledger_df(
            spark, [make_ledger_row(i / 9, account=str(2 * i)) for i in row_ids]
        ),
    }
    for table, schema in INPUT_SCHEMAS.items():
        df = (
            large_dfs[table].repartition(FILES)
            if table in large_dfs
            else make_df(spark, [], schema)
        )
        df.write.parquet(input_path(str(data_dir), table))
    return str(data_dir)


def get_max_rows_per_task(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def submit_queries_with_large_splits(request, spark, queries, input_dir):
    """Fixture helper: yield futures of each selected query's result and max rows per task entering each repartition of ledger-keyed data."""
    max_task_rows = defaultdict(list)
    dataframe_cls = type(spark.range(0))

    def instrument_shuffle(shuffle_method):
        def wrapper(df, *args):
            if set(LEDGER_KEY) <= set(df.columns):
                max_task_rows[df.sparkSession.conf.get("tests.query", None)].append(
                    get_max_rows_per_task(df)
                )
            return shuffle_method(df, *args)

        return wrapper

    def run_query(name):
        session = create_large_split_session(spark)
        session.conf.set("tests.query", name)
        return queries[name](session, input_dir).toArrow(), max_task_rows[name]

    patched_methods = {
        name: instrument_shuffle(getattr(dataframe_cls, name))
        for name in ("repartition", "repartitionByRange")
    }
    with mock.patch.multiple(dataframe_cls, **patched_methods):
        yield from submit_for_selected_tests(request, run_query, "name")


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    return write_large_tables(spark, tmp_path_factory.mktemp("large"))


def test_input_and_layer_scans_use_small_splits_without_changing_session_config(
    spark, large_dir, tmp_path
):
    session = create_large_split_session(spark)
    bronze = bronze_table(session, f"{tmp_path}/bronze")
    silver = silver_table(session, f"{tmp_path}/silver")
    bronze.append(read_input(session, large_dir, BRONZE))
    silver.replace(ledger_df := read_input(session, large_dir, LEDGER))
    for df in (
        ledger_df,
        bronze.read(),
        silver.read(),
        silver.read_partitions(silver.partitions()),
    ):
        assert df.sparkSession is session and df.count() == TABLE_ROWS
        assert get_max_rows_per_task(df) <= 2 * TASK_ROWS
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_scan_respects_smaller_session_split_size(spark, large_dir):
    session = create_large_split_session(spark)
    session.conf.set(MAX_PARTITION_BYTES_KEY, "8KB")
    assert (
        get_max_rows_per_task(read_input(session, large_dir, BRONZE))
        < 1.1 * TABLE_ROWS / FILES
    )


def test_upsert_shuffles_once_without_key_hash_column(
    spark, large_dir, tmp_path, capsys
):
    session = create_large_split_session(spark)
    original_write = DataFrameWriter.parquet
    silver = silver_table(session, f"{tmp_path}/silver")
    ledger_df = read_input(session, large_dir, LEDGER)
    silver.replace(ledger_df)

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        silver.upsert(ledger_df, LEDGER_KEY)
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", shuffled_columns)) == {
        *silver.schema.names,
        "_is_new",
    }
    assert_same_rows(silver.read(), ledger_df)


SCAN_SHUFFLE_QUERIES = [
    "silver_month_backfill",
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


@pytest.fixture(scope="module")
def results(request, spark, large_dir):
    yield from submit_queries_with_large_splits(request, spark, QUERIES, large_dir)


@pytest.mark.parametrize("name", SCAN_SHUFFLE_QUERIES)
def test_query_limits_shuffled_rows_per_task(spark, large_dir, results, name):
    actual, max_task_rows = results[(name,)].result()
    assert max(filter(None, max_task_rows)) <= 2 * TASK_ROWS
    assert_same_rows(
        actual,
        (
            run_sql(get_query_sql(name), large_dir)
            if get_query_sql(name)
            else QUERIES[name](spark, large_dir)
        ),
    )
