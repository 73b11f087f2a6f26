"""Tests that table writes are atomic and idempotent."""

import itertools
from functools import partial
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col

from ledgermill.sources.scratch import held, materialize, make_scratch_path
from ledgermill.sources.tables import (
    AppendTable,
    PartitionedTable,
    Table,
    IncompleteWriteError,
)
from tests.builders import make_df_from_columns
from tests.comparison import read_data_files, values
from tests.stops import Stopped, interrupt_after_renames, stop_when


def _parts(spark, base_dir) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{base_dir}/parts [a]", "part bigint, code string", "part", ["code"]
    )


def test_replace_can_read_from_target_table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/numbers", "id bigint")
    assert not table.exists() and table.read().count() == 0
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert values(table.read(), "id") == [1, 2]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(5).selectExpr("if(id = 4, raise_error('broken row'), id) AS id")
        )
    assert values(table.read(), "id") == [0, 1]


def test_write_is_not_published_when_audit_fails(spark, tmp_path):
    def fail_audit(written_df):
        raise ValueError(f"{written_df.count()} rows are too many")

    table = Table(spark, f"{tmp_path}/numbers")
    with pytest.raises(ValueError, match="5 rows"):
        table.replace(spark.range(5), audit=fail_audit)
    assert not table.exists()


def test_append_retry_is_idempotent_at_every_failure_point(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/log", "id bigint")
    for num_renames in itertools.count(1):
        append = partial(
            table.append,
            spark.range(num_renames, num_renames + 1, numPartitions=1),
            f"write-{num_renames}",
        )
        was_interrupted = interrupt_after_renames(num_renames, append)
        append()
        assert values(table.read(), "id") == list(range(1, num_renames + 1))
        if not was_interrupted:
            break


def test_append_rejects_directory_without_batch_layout(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="not laid out in batches"):
        AppendTable(spark, f"{tmp_path}/plain").append(spark.range(1))


def test_replace_partitions_is_atomic_at_every_failure_point(spark, tmp_path):
    old_codes = ["old"] * 2
    _parts(spark, tmp_path).replace(
        make_df_from_columns(spark, part=[1, 2], code=old_codes)
    )
    for num_renames in itertools.count(1):
        new_codes = [f"v{num_renames}"] * 2
        df = make_df_from_columns(spark, part=[1, 2], code=new_codes)
        was_interrupted = interrupt_after_renames(
            num_renames,
            partial(_parts(spark, tmp_path).replace_partitions, df, ["1", "2"]),
        )
        actual_codes = values(_parts(spark, tmp_path).recover().read(), "code")
        assert actual_codes == new_codes or (
            was_interrupted and actual_codes == old_codes
        )
        if not was_interrupted:
            break
        old_codes = actual_codes


def test_read_raises_on_incomplete_write_without_modifying_files(spark, tmp_path):
    df = make_df_from_columns(spark, part=[1, 2], code="ab")
    with stop_when(lambda target: target.endswith("part=1")), pytest.raises(Stopped):
        _parts(spark, tmp_path).replace_partitions(df, ["1", "2"])
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(IncompleteWriteError):
        _parts(spark, tmp_path).read()
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_replace_partitions_clears_targets_without_rows_and_preserves_other_partitions(
    spark, tmp_path
):
    table = _parts(spark, tmp_path)
    table.replace(make_df_from_columns(spark, part=[1, 2, 3], code="abc"))
    unaffected_files = read_data_files(tmp_path / "parts [a]" / "part=3")

    table.replace_partitions(
        make_df_from_columns(spark, part=[1], code="x"), ["1", "2"]
    )

    assert values(table.read(), "part", "code") == [(1, "x"), (3, "c")]
    assert (
        unaffected_files
        and read_data_files(tmp_path / "parts [a]" / "part=3") == unaffected_files
    )
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(make_df_from_columns(spark, part=[3], code="y"), ["1"])


def test_upsert_appends_files_for_new_keys_and_compacts_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgermill.sources.tables._MOST_SMALL_FILES", 2)
    table, file_counts = _parts(spark, tmp_path), []
    for code in "abcda":
        table.upsert(make_df_from_columns(spark, part=[1], code=code), ["part", "code"])
        file_counts.append(len(read_data_files(tmp_path / "parts [a]")))
    assert file_counts == [1, 2, 3, 1, 1] and values(table.read(), "code") == list(
        "abcd"
    )


def test_matching_does_not_evaluate_input_when_table_does_not_exist(spark, tmp_path):
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('the rows were read')) AS part", "'a' AS code"
    )
    assert _parts(spark, tmp_path).matching(failing_df, ["part", "code"]).count() == 0


def test_upsert_does_not_recache_or_unpersist_cached_input(spark, tmp_path):
    table = _parts(spark, tmp_path)
    with held(
        make_df_from_columns(spark, code="ab", part=[1, 2], other="xy")
    ) as cached_df:
        with mock.patch.object(
            type(cached_df),
            "persist",
            side_effect=AssertionError("the rows were cached again"),
        ):
            table.upsert(cached_df, ["part", "code"])
        assert cached_df.storageLevel.useMemory
    assert values(table.read(), "part", "code") == [(1, "a"), (2, "b")]


def test_upsert_shuffles_filtered_out_rows_only_if_they_can_delete_existing_rows(
    spark, tmp_path
):
    table = PartitionedTable(
        spark,
        f"{tmp_path}/sizes",
        "part bigint, code string, size bigint",
        "part",
        ["code"],
    )
    table.replace(
        make_df_from_columns(
            spark, part=[1, 1, 1], code=["a", None, "c"], size=[5, 5, 5]
        )
    )
    updates_df = make_df_from_columns(
        spark,
        part=[1, 1, 2, 2, 2, 3],
        code=["a", None, *"ddef"],
        size=[0, None, 7, 7, 0, None],
    )
    with mock.patch.object(table, "_merged", wraps=table._merged) as merge_spy:
        assert table.upsert(updates_df, ["part", "code"], keep=col("size") > 0) == [
            "1",
            "2",
            "3",
        ]
    assert values(merge_spy.call_args.args[1], "code") == [None, *"add"]
    assert (
        table.upsert(updates_df.limit(0), ["part", "code"], keep=col("size") > 0) == []
    )
    assert values(table.read(), "part", "code", "size") == [(1, "c", 5), (2, "d", 7)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert values(materialized_df, "id") == [0, 1, 2]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )


@pytest.mark.parametrize(("new_rows", "keeps_files"), [(2, True), (2000, False)])
def test_only_large_upsert_rewrites_files_without_matching_keys(
    spark, tmp_path, new_rows, keeps_files
):
    def make_range_df(start, end):
        return spark.range(start, end).selectExpr("1L AS part", "string(id) AS code")

    table = _parts(spark, tmp_path)
    table.replace(make_range_df(0, 100))
    files_before = read_data_files(tmp_path / "parts [a]")
    assert table.upsert(make_range_df(100, 100 + new_rows), ["part", "code"]) == ["1"]
    assert values(table.read(), "code") == sorted(map(str, range(100 + new_rows)))
    assert (
        files_before.items() <= read_data_files(tmp_path / "parts [a]").items()
    ) == keeps_files
