"""Test minimax sharding against dynamic programming over all contiguous partitions."""

import random
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgermill.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.comparison import values
from tests.llm.corpus import table

DOCUMENT_SIZE_SCHEMA = "doc_id long, name string, bytes long"


def compute_min_shard_capacity(sizes, n_shards):
    offsets = np.array([0, *accumulate(sizes)])
    best = offsets
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], offsets[i] - offsets[: i + 1]).min()
                for i in range(len(offsets))
            ]
        )
    return best[-1]


def collect_shards(df, n_shards):
    """Return each shard's rows in slot order, asserting that shard and slot numbers have no gaps."""
    rows = values(
        assign_shards(df, n_shards, size="bytes", group="name"),
        "shard",
        "slot",
        "doc_id",
        "name",
        "bytes",
    )
    rows_by_shard = {
        shard: list(members) for shard, members in groupby(rows, lambda row: row[0])
    }
    assert all(
        [row[1] for row in members] == list(range(len(members)))
        for members in rows_by_shard.values()
    )
    assert list(rows_by_shard) == list(range(len(rows_by_shard)))
    return [[row[2:] for row in members] for members in rows_by_shard.values()]


@pytest.mark.parametrize("probes", [2, 256])
def test_finds_minimum_capacity_regardless_of_probe_count(spark, probes):
    rng = random.Random(probes)
    sizes = [int(10 * rng.paretovariate(1.5)) - 10 for _ in range(1500)]
    offsets = [0, *accumulate(sizes)]
    boundaries = find_minimax_boundaries(
        table(spark, pairwise(offsets), "start long, end long"), 7, probes
    )
    assert (
        set(boundaries) <= set(offsets)
        and len(boundaries) == 7
        and boundaries[-1] == offsets[-1]
    )
    assert max(np.diff([0, *boundaries])) == compute_min_shard_capacity(sizes, 7)


def test_keeps_groups_intact_and_minimizes_largest_shard_for_group_order(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, str(rng.randrange(300)), rng.randint(1, 99)) for doc_id in range(600)
    ]
    shards = collect_shards(table(spark, rows, DOCUMENT_SIZE_SCHEMA), 9)
    groups = [
        list(members)
        for shard in shards
        for _, members in groupby(shard, lambda row: row[1])
    ]
    assert sorted(row for shard in shards for row in shard) == rows
    assert len(groups) == len({name for _, name, _ in rows}) and all(
        group == sorted(group) for group in groups
    )
    sizes = [sum(row[2] for row in group) for group in groups]
    assert max(
        sum(row[2] for row in shard) for shard in shards
    ) == compute_min_shard_capacity(sizes, 9)
    assert (
        collect_shards(table(spark, rows[::-1], DOCUMENT_SIZE_SCHEMA).repartition(3), 9)
        == shards
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark):
    rows = [
        (doc_id, "hot" if doc_id < 900 else str(doc_id), 10) for doc_id in range(2700)
    ]
    assert [
        len(shard)
        for shard in collect_shards(table(spark, rows, DOCUMENT_SIZE_SCHEMA), 10)
    ] == [900] + [200] * 9


@pytest.mark.parametrize(
    ("groups", "expected"), [(6, [2, 1, 1, 1, 1]), (3, [1, 1, 1]), (0, [])]
)
def test_no_shard_is_empty_given_enough_groups(spark, groups, expected):
    df = table(
        spark,
        [(doc_id, str(doc_id), 10) for doc_id in range(groups)],
        DOCUMENT_SIZE_SCHEMA,
    )
    assert [len(shard) for shard in collect_shards(df, 5)] == expected


def test_assigns_slots_to_nulls_and_duplicates_and_replaces_conflicting_columns(spark):
    rows = [
        (None, None, 5),
        (1, None, None),
        *[(2, "twice", 3)] * 2,
        (3, "negative", -9),
        (4, "huge", 2**40),
    ]
    df = table(spark, rows, DOCUMENT_SIZE_SCHEMA).selectExpr(
        "*", "'x' AS shard", "1 AS key", "2 AS size", "3 AS _slice"
    )
    largest_shard, *other_shards = collect_shards(df, 3)
    assert largest_shard == [rows[-1]] and sorted(
        map(repr, sum(other_shards, []))
    ) == sorted(map(repr, rows[:-1]))
    assert all(
        (rows[0] in shard) == (rows[1] in shard) != (rows[2] in shard)
        for shard in other_shards
    )


def test_shard_files_preserve_slot_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        spark.range(400).selectExpr("id % 2 AS shard", "199 - id div 2 AS slot"),
        f"{tmp_path}/shards",
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(200))
