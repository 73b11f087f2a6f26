"""Test lattice hashing and check embedding groups against a brute-force pairwise comparison."""

import numpy as np
import pytest

from ledgermill.llm.embedding_dedup import group_by_embedding
from ledgermill.llm.lattice import NEIGHBOUR_STEPS, LatticeIndex, nearest_points
from tests.comparison import values
from tests.llm.corpus import find_component_ids, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decodes_to_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert (
        NEIGHBOUR_STEPS.shape == (240, 8)
        and (np.square(NEIGHBOUR_STEPS).sum(1) == 2).all()
    )
    assert (
        (nearest.sum(1) % 2 == 0).all()
        and (nearest % 1 == nearest[:, :1] % 1).all()
        and (2 * nearest % 1 == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T).max() <= 1


@pytest.mark.parametrize(
    ("count", "threshold"), [(10**3, 0.95), (10**8, 0.95), (10**4, 0.8)]
)
def test_index_maintains_recall_at_threshold_across_corpus_sizes(count, threshold):
    rng = np.random.default_rng(1)
    index = LatticeIndex.design(count, 64, threshold, 0.999, 4096, 4, 0)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))

    def collision_rate(others):
        return (
            (index.cells(vectors)[:, :, None] == index.cells(others)[:, None, :])
            .any((1, 2))
            .mean()
        )

    assert collision_rate(rotate_vectors(vectors, threshold, rng)) > 0.99
    assert threshold < 0.95 or collision_rate(vectors[::-1]) < 0.15


def test_counts_each_edge_once_in_dense_clusters_and_chains(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(200, 32)))
    chain = [l2_normalize(rng.normal(size=(1, 32)))]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    cluster = rotate_vectors(base[[0] * 150], 0.975, rng)
    just_below = rotate_vectors(base[1:40], 0.9499, rng)
    just_above = 7 * rotate_vectors(base[40:80], 0.9501, rng)
    vectors = rng.permutation(
        np.vstack([base, *chain, cluster, cluster[:20], just_below, just_above])
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = find_component_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    result_df = group_by_embedding(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        recall=1 - 1e-9,
        tile_rows=40,
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in roots
    ]


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
        (10, [1.0]),
        (11, [1e300, 0.0]),
        (12, [1e-300, 0.0]),
    ]
    rows += [(20, [0.0, 1.0]), (20, [0.0, 1.0])]
    vectors_df = table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS kept", "3 AS cell"
    )
    assert values(group_by_embedding(vectors_df), *RESULT_COLUMNS) == [
        *[(vec_id, 0, vec_id, True) for vec_id in (None, *range(8))],
        *[(vec_id, 2, 10, vec_id == 10) for vec_id in (10, 11, 12)],
        *[(20, 1, 20, True)] * 2,
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0, 0.0]), (2, [19.0, 5.0, 3.0, 2.0, 1.0])]
    assert values(
        group_by_embedding(table(spark, rows, VECTOR_SCHEMA)), *RESULT_COLUMNS
    ) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input_returns_no_rows(spark):
    assert group_by_embedding(table(spark, [], VECTOR_SCHEMA)).count() == 0
