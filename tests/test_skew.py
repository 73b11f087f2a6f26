"""Tests that skew-handling operators match their naive equivalents and balance rows across tasks."""

import random
import statistics
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from ledgermill.analysis.duplicates import find_duplicate_keys
from ledgermill.operators.components import connected_components
from ledgermill.operators.joins import BROADCAST_BYTES_SETTING, LookupTable, tiled_join
from ledgermill.operators.keys import preaggregate_hot_keys
from ledgermill.operators.running import (
    SLICE,
    compute_exact_medians,
    with_running_totals,
    with_range_slices,
)
from ledgermill.operators.silver import clean_ledger_rows, filter_valid_rows
from ledgermill.operators.versions import deduplicate_per_load, newest_versions
from ledgermill.plans.layers import silver_table
from ledgermill.plans.silver import rebuild
from ledgermill.queries.catalog import QUERIES, get_query_sql
from ledgermill.schema import ACCOUNT, AMOUNT, LEDGER_COLUMNS, INGESTED_AT
from tests.builders import (
    bronze_row,
    make_df_from_columns,
    day,
    make_baseline_rows,
    make_staged_df,
)
from tests.comparison import assert_same_rows, run_sql, values


@pytest.fixture
def nothing_is_small(configure):
    """Disable broadcast joins and AQE partition coalescing, so joins shuffle into uncoalesced partitions."""
    configure(BROADCAST_BYTES_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _get_max_partition_share(df, partition_col) -> float:
    partition_sizes = Counter(values(df.withColumn("part", partition_col), "part"))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_is_salted_and_matches_plain_join(spark, nothing_is_small, how):
    skewed_df = spark.range(0, 3000, numPartitions=16).selectExpr(
        "if(id % 3 > 0, 0, nullif(id % 500, 7)) AS key", "id"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS label")
    lookup = LookupTable(lookup_df, ["key"])
    joined_df = lookup.join_to(skewed_df, how)
    assert not lookup.is_small
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert _get_max_partition_share(joined_df, spark_partition_id()) < 0.45


def test_hot_key_in_single_partition_is_distributed_across_tasks(
    spark, nothing_is_small
):
    skewed_df = spark.range(0, 3000, numPartitions=1).selectExpr("0L AS key", "id")
    joined_df = LookupTable(spark.range(1).toDF("key"), ["key"]).join_to(skewed_df)
    assert (
        joined_df.count() == 3000
        and _get_max_partition_share(joined_df, spark_partition_id()) < 0.45
    )


def test_find_duplicate_keys_counts_hot_key_files_and_loads_separately_from_amounts(
    spark,
):
    hot_key_rows = [
        bronze_row(float(i), load=i % 3, file=str(i % 5000)) for i in range(30_000)
    ]
    duplicates_df = find_duplicate_keys(
        make_staged_df(spark, hot_key_rows + make_baseline_rows(1) * 2)
    )
    assert values(duplicates_df, "nb_lignes", "nb_files", "nb_loads", "amounts") == [
        (2, 1, 1, [100.0, 100.0]),
        (30_000, 5000, 3, list(range(30_000))),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "variance_drivers",
        "duplicate_export_files",
        "withdrawn_budget_keys",
        "stale_silver_rows",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(get_query_sql(name), awkward_dir)
    )


def test_tiled_join_balances_key_skewed_on_both_sides(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = spark.range(150).selectExpr("if(id < 120, 0, id) AS key", "id AS one")
    right_df = spark.range(140).selectExpr("if(id < 100, 0, id) AS key", "id AS other")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=15)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert _get_max_partition_share(joined_df, spark_partition_id()) < 0.3


def test_hot_key_versions_are_preaggregated_before_shuffle(spark):
    hot_key_rows = [bronze_row(float(i % 101), load=i % 2) for i in range(30_000)]
    valid_df = filter_valid_rows(
        make_staged_df(spark, hot_key_rows + make_baseline_rows() * 2)
    )
    assert preaggregate_hot_keys(valid_df, newest_versions).count() == 1 + 400
    deduplicated_df = deduplicate_per_load(valid_df).filter(f"{ACCOUNT} = '600'")
    assert values(deduplicated_df, INGESTED_AT, AMOUNT) == [
        (day(0), 100.0),
        (day(1), 100.0),
    ]


def test_running_totals_split_skewed_group_across_range_slices(spark):
    groups = ["hot" if i % 10 else 'é"cold' for i in range(2000)]
    weights = range(2000)
    sliced_df = with_range_slices(
        make_df_from_columns(spark, group=groups, weight=weights), ["group", "weight"]
    )
    totals_df = with_running_totals(
        sliced_df, ["group"], ["weight"], {"sum": col("weight")}
    )

    running_totals, expected = Counter(), []
    for group, weight in zip(groups, weights):
        running_totals[group] += weight
        expected.append((weight, running_totals[group]))
    assert values(totals_df, "weight", "sum_through") == expected
    assert dict(values(totals_df, "group", "sum_all")) == running_totals
    assert _get_max_partition_share(sliced_df, col(SLICE)) < 0.2


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(3)
    groups = {
        str(size): [rng.lognormvariate(0, 9) for _ in range(size)]
        for size in (1, 2, 3, 4, 101, 20_000)
    }
    groups |= {
        "equal": [5.0] * 3000,
        "two values": [1.0, 1e15] * 1500,
        "tiny steps": [1.0, 1.0 + 2**-51] * 4,
    }
    df = make_df_from_columns(
        spark,
        group=[name for name in groups for _ in groups[name]],
        value=[value for name in groups for value in groups[name]],
    )
    medians = dict(
        values(
            compute_exact_medians(df.repartition(5), ["group"], "value", "median"),
            "group",
            "median",
        )
    )
    assert medians == {
        name: statistics.median(group_values) for name, group_values in groups.items()
    }


def test_connected_components_handles_long_chain_and_star_graph(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1200)],
        (5000, 5000),
        (1000, 2000),
    ]
    roots_df = connected_components(
        make_df_from_columns(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 2000]
    ]
    assert values(roots_df, "node", "root") == expected


def test_rebuild_succeeds_when_every_read_task_fails_first_attempt(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    staged_df = make_staged_df(
        spark, [*make_baseline_rows(), bronze_row(1e15), bronze_row(1.0)]
    ).coalesce(2)
    silver = silver_table(spark, f"{tmp_path}/silver")
    rebuild(staged_df.mapInArrow(fail_first_attempt, staged_df.schema), silver)
    assert_same_rows(
        silver.read().select(*LEDGER_COLUMNS), clean_ledger_rows(staged_df)
    )
