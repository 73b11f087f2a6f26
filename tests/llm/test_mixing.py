"""Test hierarchical token budgets against hand-computed values, and sampling against a sequential epoch scan."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from ledgermill.llm.mixing import MixLevel, allocate_token_budget, mix_sources
from ledgermill.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparison import values
from tests.llm.corpus import get_physical_plan, table

SOURCE_TEXT_SCHEMA = "doc_id long, text string, lang string, source string"
UNIFORM_LEVELS = [MixLevel("lang"), MixLevel("source")]


def collect_token_budgets(spark, supplies, levels, budget, max_epochs=1.0):
    leaves_df = table(
        spark,
        zip(map(list, supplies), supplies.values()),
        "path array<string>, supply long",
    )
    return {
        "".join(path): tokens
        for path, tokens in allocate_token_budget(
            leaves_df, levels, budget, max_epochs
        ).collect()
    }


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ({"ax": 900, "ay": 900, "bz": 900}, {"ax": 100, "ay": 100, "bz": 200}),
        ({"ax": 10, "ay": 900, "bz": 900}, {"ax": 10, "ay": 190, "bz": 200}),
        ({"ax": 10, "ay": 50, "bz": 900}, {"ax": 10, "ay": 50, "bz": 340}),
        ({"ax": 10, "ay": 50, "bz": 70}, {"ax": 10, "ay": 50, "bz": 70}),
    ],
    ids=[
        "plenty",
        "a sibling makes up for it",
        "the parent's sibling does",
        "the corpus is too small",
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, supplies, expected
):
    assert collect_token_budgets(spark, supplies, UNIFORM_LEVELS, 400) == expected


def test_weights_apply_by_name_or_path_and_zero_excludes_a_subtree(spark):
    levels = [
        MixLevel("lang", {"a": 3, "c": 0}),
        MixLevel("source", {"x": 2, ("b", "x"): 0}),
    ]
    supplies = dict.fromkeys(["ax", "ay", "bx", "by", "cx"], 100)
    assert collect_token_budgets(spark, supplies, levels, 401, max_epochs=1.5) == {
        "ax": 150,
        "ay": 150,
        "by": 101,
    }
    assert sorted(
        collect_token_budgets(
            spark, dict.fromkeys("abc", 99), [MixLevel("lang")], 100
        ).values()
    ) == [33, 33, 34]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_selects_shortest_epoch_prefix_that_fills_each_leaf_budget(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["rare"] * 40 + [None] * 150
    docs = table(
        spark,
        [
            (n, "w " * rng.randint(1, 30), "aa", source)
            for n, source in enumerate(sources)
        ],
        SOURCE_TEXT_SCHEMA,
    )
    epochs_df = docs.withColumn(
        "epoch", explode(sequence(lit(0), lit(4).cast("long")))
    ).orderBy("epoch", xxhash64(xxhash64(lit(7), "doc_id", "text"), "epoch"))
    tokens_by_source, expected = Counter(), []
    for row in epochs_df.collect():
        if tokens_by_source[row.source] < 2000:
            tokens_by_source[row.source] += len(row.text) // 2
            expected.append((row.doc_id, row.epoch, len(row.text) // 2))
    mixed_df = mix_sources(
        docs.repartition(5), UNIFORM_LEVELS, budget=6000, max_epochs=5, seed=7
    )
    assert values(mixed_df, "doc_id", "epoch", "n_tokens") == sorted(expected)
    assert max(epoch for _, epoch, _ in expected) == 3
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "Pandas", "InArrow")
    )


def test_handles_edge_case_documents_and_replaces_conflicting_columns(spark):
    rows = [
        (1, None, "a", "x"),
        (2, " \n", "a", "x"),
        (None, "w", None, None),
        *[(3, "w w", "a", "x")] * 2,
    ]
    docs = table(
        spark, [*rows, (4, "w " * 500_000, "a", "y")], SOURCE_TEXT_SCHEMA
    ).selectExpr("*", "9 AS epoch", "8 AS path")
    mixed_df = mix_sources(docs, UNIFORM_LEVELS)
    assert mixed_df.columns == [*docs.columns, "n_tokens"]
    assert values(mixed_df, "doc_id", "epoch", "n_tokens") == [
        (None, 0, 1),
        (3, 0, 2),
        (3, 0, 2),
        (4, 0, 500_000),
    ]


def test_uses_precomputed_token_counts_and_does_not_truncate_documents(spark):
    docs = table(
        spark,
        [(1, "w", 1000), (2, "w", None), (3, "w", -5)],
        "doc_id long, text string, n_tokens int",
    )
    assert values(
        mix_sources(docs, [MixLevel("text")], budget=10, tokens="n_tokens"),
        "doc_id",
        "n_tokens",
    ) == [(1, 1000)]


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert (
        mix_sources(table(spark, [], SOURCE_TEXT_SCHEMA), UNIFORM_LEVELS).count() == 0
    )
    assert (
        mix_sources(
            table(spark, [(1, "w", "a", "x")], SOURCE_TEXT_SCHEMA),
            UNIFORM_LEVELS,
            budget=0,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="weights"):
        MixLevel("lang", {"a": -1})
