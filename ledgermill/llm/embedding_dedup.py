"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing (LSH).

Exact duplicates are collapsed first. Each distinct vector is assigned to the E8 cells it probes, and
vectors in the same cell are compared by exact cosine similarity. An oversized cell is hash-partitioned
into strips, and each pair of strips forms a tile. A tile emits only per-vector link counts and a
spanning forest, so the pairs of a large cluster are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
)

from ledgermill.llm.batches import (
    to_list_array,
    to_padded_matrix,
    run_bounds,
    align_batches_to_keys,
)
from ledgermill.llm.columns import digest, is_finite_vector
from ledgermill.llm.groups import with_representatives
from ledgermill.llm.lattice import LatticeIndex
from ledgermill.operators.components import compute_star_edges
from ledgermill.operators.joins import LookupTable, salted_join
from ledgermill.session import get_shuffle_partitions
from ledgermill.sources.scratch import materialize, materialize_with_metrics

_TILE_KEY = ("cell", "low_strip", "high_strip")
_ROWS_PER_BATCH = 256


def group_by_embedding(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.999,
    probes: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked when they collide in the index and their double-precision cosine similarity is at
    least ``threshold``. Identical vectors always collide. Regardless of table size, a pair exactly at the
    threshold collides with probability ``recall``, and a closer pair with higher probability.
    ``component_id`` is the minimum id in the row's connected component, and ``kept`` flags rows with that id.

    A row with a null id, or whose vector is null, empty, zero or contains a null or non-finite value, has
    no links and is kept. Shorter vectors are zero-padded. Duplicate rows each appear in the output and
    count as links of each other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and 1 <= probes <= 240 and tile_rows >= 1
    ):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, probes from 1 to 240, and tile_rows above 0"
        )
    row_id = col(id_column)
    vector = col(vector_column)
    is_valid = (
        row_id.isNotNull() & is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        row_id.alias("id"),
        vector.alias("vector"),
        when(is_valid, digest(vector)).alias("node"),
    )
    distinct = rows.groupBy("node").agg(
        F.min("id").alias("first"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct, stats = materialize_with_metrics(
        distinct.dropna(subset="node"), "vectors", width=F.max(size("vector"))
    )
    index = LatticeIndex.design(
        stats["rows"], stats["width"] or 1, threshold, recall, tile_rows, probes, seed
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_tiles(batch, index, threshold)
            for batch in align_batches_to_keys(batches, _TILE_KEY)
        )

    edges = _assign_tiles(distinct, index, tile_rows).mapInArrow(
        verify, "node binary, root binary, links long"
    )
    edges = materialize(edges, "vector-links")
    nodes = distinct.drop("vector").join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    grouped = salted_join(
        rows.drop("vector"),
        with_representatives(nodes, edges.select("node", "root")),
        ["node"],
        "left",
    )
    return grouped.select(
        col("id").alias(id_column),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        expr("coalesce(leader, id) AS component_id"),
        expr("coalesce(leader = id, true) AS kept"),
    )


def _assign_tiles(
    distinct: DataFrame, index: LatticeIndex, tile_rows: int
) -> DataFrame:
    """Return one row per vector and assigned tile, sorted by tile and strip within each partition."""

    @arrow_udf("array<long>")
    def probe_cells(vectors: pa.Array) -> pa.Array:
        cells = index.cells(_rescale_vectors(vectors, index.width))
        return to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))

    entries = distinct.select(
        "node", "copies", "vector", explode(probe_cells("vector")).alias("cell")
    )
    oversized_cells = LookupTable(
        entries.groupBy("cell").count().filter(col("count") > tile_rows), ["cell"]
    )
    n_strips = coalesce(ceil(col("count") / tile_rows), lit(1)).cast("int")
    paired = oversized_cells.join_to(entries, "left").select(
        *entries.columns,
        pmod(F.hash("node"), n_strips).alias("strip"),
        explode(sequence(lit(0), n_strips - 1)).alias("partner"),
    )
    tiles = paired.withColumns(
        {
            "low_strip": least("strip", "partner"),
            "high_strip": greatest("strip", "partner"),
        }
    )
    partitioned = tiles.drop("partner").repartition(
        get_shuffle_partitions(distinct.sparkSession), *_TILE_KEY
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY, "strip")


def _rescale_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to doubles and scale each by a power of two to avoid overflow or underflow when squaring."""
    matrix = to_padded_matrix(vectors, width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _verify_tiles(
    batch: pa.RecordBatch, index: LatticeIndex, threshold: float
) -> pa.RecordBatch:
    """Return the tile-local component root and linked row count for each entry with links in its tile."""
    vectors = _rescale_vectors(batch["vector"], index.width)
    norms = np.linalg.norm(vectors, axis=1)
    cell, low_strip, high_strip, strip, copies = (
        batch[name].to_numpy() for name in (*_TILE_KEY, "strip", "copies")
    )
    n_links = np.zeros(batch.num_rows, np.int64)
    roots = np.arange(batch.num_rows)
    for start, end in run_bounds(cell, low_strip, high_strip):
        if end - start > 1:
            tile = slice(start, end)
            split = (
                None
                if low_strip[start] == high_strip[start]
                else np.sum(strip[tile] == low_strip[start])
            )
            pairs = _find_similar_pairs(vectors[tile], norms[tile], split, threshold)
            nodes = tile_roots = np.empty(0, np.int64)
            for left, right in _deduplicate_pairs(
                pairs, vectors[tile], index, cell[start]
            ):
                for src, dst in ((left, right), (right, left)):
                    np.add.at(n_links[tile], src, copies[tile][dst])
                nodes, tile_roots = compute_star_edges(
                    np.append(nodes, left), np.append(tile_roots, right), end - start
                )
            roots[start + nodes] = start + tile_roots
    linked = np.flatnonzero(n_links)
    keys = batch["node"]
    return pa.record_batch(
        {
            "node": keys.take(linked),
            "root": keys.take(roots[linked]),
            "links": n_links[linked],
        }
    )


def _find_similar_pairs(
    vectors: np.ndarray, norms: np.ndarray, split: int | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs whose cosine similarity is at least ``threshold``.

    The first ``split`` rows are compared with the rest. If ``split`` is None, all pairs are compared.
    """
    n_left = len(vectors) if split is None else split
    for start in range(0, n_left, _ROWS_PER_BATCH):
        rows = slice(start, min(start + _ROWS_PER_BATCH, n_left))
        right_start = start if split is None else split
        similarities = (
            vectors[rows]
            @ vectors[right_start:].T
            / np.outer(norms[rows], norms[right_start:])
        )
        left, right = np.nonzero(similarities >= threshold)
        left, right = left + start, right + right_start
        if (is_ordered := left < right).any():
            yield left[is_ordered], right[is_ordered]


def _deduplicate_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
    vectors: np.ndarray,
    index: LatticeIndex,
    cell: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Drop pairs that also share a cell with a smaller key, so each pair is counted in only one cell."""
    cells = np.zeros((len(vectors), len(index.shifts) * index.probes), np.int64)
    cached = np.zeros(len(vectors), bool)
    for left, right in pairs:
        in_pair = np.zeros(len(vectors), bool)
        in_pair[left] = in_pair[right] = True
        cells[in_pair & ~cached] = index.cells(vectors[in_pair & ~cached])
        cached |= in_pair
        rows, columns = np.nonzero((cells < cell) & in_pair[:, None])
        smaller_keys, bit_indices = np.unique(cells[rows, columns], return_inverse=True)
        # Each vector has a bitset of the smaller cell keys it probes, packed into 64-bit words.
        bitsets = np.zeros((len(smaller_keys) // 64 + 1, len(vectors)), np.int64)
        np.bitwise_or.at(bitsets, (bit_indices // 64, rows), 1 << (bit_indices % 64))
        for word in bitsets:
            is_new = (word[left] & word[right]) == 0
            left, right = left[is_new], right[is_new]
        yield left, right
