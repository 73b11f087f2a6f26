"""Test exact top-k search against a brute-force ranking."""

import random

from ledgermill.llm.search import search_top_k
from tests.comparison import values
from tests.llm.corpus import get_physical_plan, table

WHOLE = "vec_id long, embedding array<long>"
REAL = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("query_id", "rank", "candidate_id", "score")


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        costs = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        ]
    return sorted(results)


def make_integer_vectors(count, dim):
    rng = random.Random(count)
    return [
        (vec_id, rng.choices(range(-2, 3), k=dim))
        for vec_id in rng.sample(range(-count, count), count)
    ]


def test_multilevel_block_merge_matches_brute_force_and_breaks_ties_by_smaller_id(
    spark,
):
    rows = make_integer_vectors(300, 3)
    result_df = search_top_k(
        table(spark, rows[:60], WHOLE),
        table(spark, rows, WHOLE),
        7,
        block_bytes=1400,
        fan_in=3,
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_top_k(rows[:60], rows, 7)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Broadcast", "Cartesian")
    )


def test_breaks_ties_across_tiles_within_one_shard(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    rows = make_integer_vectors(9000, 2)
    result_df = search_top_k(
        table(spark, rows[:5], WHOLE), table(spark, rows, WHOLE), 500
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_top_k(rows[:5], rows, 500)


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    assert values(
        search_top_k(table(spark, rows, WHOLE), table(spark, rows, WHOLE)),
        *RESULT_COLUMNS
    ) == brute_force_top_k(rows, rows, 10)
    overflow_df = table(
        spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)]), (4, [1])], WHOLE
    )
    assert values(
        search_top_k(overflow_df.filter("vec_id = 1"), overflow_df), "score"
    ) == [1 - 2**63, 2**62, 2**63 - 1]


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 0.25, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = table(spark, valid_rows + invalid_rows, REAL).selectExpr(
        "*", "1 AS id", "2 AS shard", "3 AS score", "4 AS count"
    )
    assert values(search_top_k(df, df), *RESULT_COLUMNS) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_deduplicates_queries_and_ranks_duplicate_candidates_separately(spark):
    queries = table(spark, [(1, [1]), (1, [1])], WHOLE)
    candidates = table(spark, [(1, [9]), (2, [5]), (2, [5]), *[(3, [4])] * 50], WHOLE)
    assert values(search_top_k(queries, candidates, 3), *RESULT_COLUMNS) == [
        (1, 1, 2, 5),
        (1, 2, 2, 5),
        (1, 3, 3, 4),
    ]
    assert values(
        search_top_k(queries, candidates, 1, exclude_own_id=False), *RESULT_COLUMNS
    ) == [(1, 1, 1, 9)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = table(spark, [(1, [1])], WHOLE)
    empty_df = table(spark, [], WHOLE)
    assert (
        search_top_k(df, empty_df).count()
        == search_top_k(empty_df, df).count()
        == search_top_k(df, df).count()
        == 0
    )
