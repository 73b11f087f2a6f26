"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest chain. The algorithm never adds edges and uses
only min aggregates and lookups, so the edges of a high-degree node are never collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from ledgermill.operators.joins import LookupTable
from ledgermill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node connected, directly or transitively, to a smaller node.

    ``edges`` must have two non-null columns of the same type. A component's root is its smallest node.
    Roots and isolated nodes have no row in the result.
    """
    src, dst = edges.columns
    links = _contract_partitions(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    )
    while not _is_star_forest(links):
        links = _contract_partitions(
            _small_star(materialize(_large_star(links), "links"))
        )
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = LookupTable(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least"), ["root"]
    )
    return min_neighbours.join_to(edges, "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = LookupTable(
        edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    return min_neighbours.join_to(edges).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two roots and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, hangs)")
    node_stats = endpoints.groupBy("name").agg(
        bool_or("hangs").alias("hangs"), count("*").alias("links")
    )
    return node_stats.filter("hangs AND links > 1").isEmpty()


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, as a combiner step, and truncate the lineage."""
    distinct_edges = edges.filter("node <> root").distinct()
    return materialize(
        distinct_edges.mapInArrow(
            _contract_batches, distinct_edges.schema.toNullable()
        ),
        "links",
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        endpoints = pa.chunked_array(
            [batch.column(column) for column in ("node", "root") for batch in batches]
        )
        node_ids = pc.unique(endpoints).sort()
        nodes, roots = compute_star_edges(
            *np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2), len(node_ids)
        )
        yield pa.record_batch(
            {"node": node_ids.take(nodes), "root": node_ids.take(roots)}
        )


def compute_star_edges(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges between node indices to fewer than ``num_nodes`` edges with the same connectivity.

    This is a vectorized union-find that runs within one task. Each edge's larger root is attached to its
    smaller root and paths are compressed, until every node points to the smallest node of its component.
    """
    parent = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    non_roots = np.flatnonzero(parent != np.arange(num_nodes))
    return non_roots, parent[non_roots]
