"""Near-duplicate text detection using SimHash and an exact tiled comparison of fingerprints.

Fingerprints are deduplicated, then bucketed into tiles by population count (popcount). Each pair of
tiles is compared exhaustively using XOR and bit count, unless their popcounts differ by more than the
Hamming radius: each differing bit changes the popcount by one, so such tiles cannot contain a match.

The same bound applies to the summed popcount differences of a fingerprint's segments. Larger inputs
use more segments, so tiles stay full while a growing fraction of tile pairs is pruned. The segment
count affects only performance, never the result.
"""

import re
from collections.abc import Iterator
from itertools import pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgermill.llm.batches import map_texts
from ledgermill.llm.columns import ROW, digest, pack, id_sort_key, unpack
from ledgermill.llm.groups import with_representatives
from ledgermill.operators.components import compute_star_edges
from ledgermill.operators.joins import LookupTable, salted_join
from ledgermill.session import get_shuffle_partitions
from ledgermill.sources.scratch import materialize, materialize_with_metrics

_HASH_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
_TEXT_BLOCK_BYTES = 1 << 20

_MOST_PARTS, _MOST_NEIGHBOURS = 16, 4096
# Sized so that one batch of XOR results fits in the CPU cache.
_COMPARISONS_AT_ONCE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words`` words is
    joined by spaces and hashed with XXH64. An output bit is set if it is set in more than half of the hashes.
    A text with fewer words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, text, "long")


def group_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``radius`` are connected, with no false negatives. Null texts and
    texts without words share fingerprint 0 and therefore one component. Duplicate rows and ids are preserved.
    Rows with null ids are matched normally, and a component with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    grouped = salted_join(
        rows.select("id", "node"),
        _find_representatives(rows, radius, tile_rows),
        ["node"],
    )
    return grouped.select(
        col("id").alias(id_column),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 8192,
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` component, with all columns unchanged.

    The row with the smallest id is kept (nulls last). Ties between rows with the same id are broken
    deterministically by content.
    """
    fingerprinted = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    representatives = (
        _find_representatives(fingerprinted, radius, tile_rows)
        .filter("node = leader.node")
        .select("leader.doc")
    )
    retained = representatives.join(
        fingerprinted.groupBy("doc").count().filter("count > 1"), "doc", "left"
    )
    retained, metrics = materialize_with_metrics(
        retained, "kept-documents", repeated=count("count")
    )

    rows = pack(docs, doc=digest(id_column, text_column))
    if metrics["repeated"]:
        duplicate_keys = LookupTable(
            retained.filter("count > 1").select("doc"), ["doc"]
        )
        deduplicated = (
            duplicate_keys.join_to(rows, "left_semi")
            .groupBy("doc")
            .agg(min_by(ROW, to_json(ROW)).alias(ROW))
        )
        rows = duplicate_keys.join_to(rows, "left_anti").unionByName(deduplicated)
    retained_keys = retained.select("doc").hint("shuffle_hash")
    return unpack(
        salted_join(
            rows, retained_keys, ["doc"], "left_semi", telltale=col(ROW)[id_column]
        ),
        {},
    )


def find_hamming_edges(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return enough edges to connect all ``node`` values within Hamming distance ``radius`` of each other.

    The input holds ``n_fingerprints`` distinct values. Each pair of tiles yields a spanning forest of its
    matches rather than every matching pair.
    """
    if not 0 <= radius <= 64 or tile_rows < 1:
        raise ValueError(
            "the radius must be from 0 to 64, and a tile needs at least one row"
        )
    n_segments = _choose_segment_count(n_fingerprints, radius, tile_rows)
    # The cell is a bucket key that encodes each segment's popcount as one digit.
    base = max(_segment_widths(n_segments)) + radius + 1
    cell, shift = lit(0).cast("long"), 0
    for width in _segment_widths(n_segments):
        cell = cell * base + bit_count(
            shiftrightunsigned(shiftleft("node", shift), 64 - width)
        )
        shift += width
    offsets = sorted(
        offset for offset in _neighbour_offsets(n_segments, radius, base) if offset >= 0
    )

    bucketed = fingerprints.select("node", cell.alias("cell"))
    oversized_cells = LookupTable(
        bucketed.groupBy("cell").count().filter(col("count") > tile_rows), ["cell"]
    )
    salt = pmod(xxhash64("node"), coalesce(ceil(col("count") / tile_rows), lit(1)))
    tiles = oversized_cells.join_to(bucketed, "left").groupBy(
        "cell", salt.alias("strip")
    )
    tiles = materialize(tiles.agg(collect_list("node").alias("own")), "tiles")

    right_tiles = tiles.toDF("other_cell", "other_strip", "other")
    probes = tiles.select(
        "cell", "strip", explode(lit(np.array(offsets, np.int64))).alias("step")
    )
    pairs = probes.join(
        right_tiles.drop("other"), col("cell") + col("step") == col("other_cell")
    )
    pairs = pairs.filter("step > 0 OR strip <= other_strip")
    # Tiles are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    repartitioned = pairs.join(
        tiles.hint("shuffle_hash"), ["cell", "strip"]
    ).repartition(
        get_shuffle_partitions(tiles.sparkSession), "other_cell", "other_strip"
    )
    tile_pairs = repartitioned.join(
        right_tiles.hint("shuffle_hash"), ["other_cell", "other_strip"]
    ).select("own", "other")
    return tile_pairs.mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "node long, root long"
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprinted = docs.select(
        col(id_column).alias("id"),
        digest(id_column, text_column).alias("doc"),
        fingerprint(text_column, shingle_words).alias("node"),
    )
    return materialize(fingerprinted, "fingerprints")


def _find_representatives(rows: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    nodes = rows.groupBy("node").agg(
        F.min(id_sort_key(col("id"), "doc", "node")).alias("first")
    )
    nodes, metrics = materialize_with_metrics(nodes, "fingerprints")
    return with_representatives(
        nodes, find_hamming_edges(nodes, metrics["rows"], radius, tile_rows)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _TEXT_BLOCK_BYTES)
        end = separator.start() if separator else len(text)
        # Carry over the previous block's trailing words so that shingles span block boundaries.
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        shingle_size = (
            shingle_words if n_shingles or separator else min(shingle_words, len(words))
        )
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(shingle_size)], strict=False),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
        )
        n_shingles, start = n_shingles + len(hashes), end
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _segment_widths(n_segments: int) -> list[int]:
    return [
        end - start
        for start, end in pairwise(
            64 * segment // n_segments for segment in range(n_segments + 1)
        )
    ]


def _choose_segment_count(n_fingerprints: int, radius: int, tile_rows: int) -> int:
    """Return the largest segment count at which the most probable cell is expected to fill a quarter of a tile."""
    for n_segments in range(_MOST_PARTS, 1, -1):
        max_cell_probability = prod(
            comb(width, width // 2) / 2**width for width in _segment_widths(n_segments)
        )
        n_neighbours = (
            sum(
                2**k * comb(n_segments, k) * comb(radius, k)
                for k in range(n_segments + 1)
            )
            // 2
        )
        if (
            n_fingerprints * max_cell_probability >= tile_rows / 4
            and n_neighbours <= _MOST_NEIGHBOURS
        ):
            return n_segments
    return 1


def _neighbour_offsets(n_segments: int, radius: int, base: int) -> set[int]:
    """Return the offsets between cells whose segment popcounts are within L1 distance ``radius``."""
    if not n_segments:
        return {0}
    deltas = range(-radius, radius + 1)
    return {
        prefix * base + delta
        for delta in deltas
        for prefix in _neighbour_offsets(n_segments - 1, radius - abs(delta), base)
    }


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["own"], batch["other"], strict=True):
            left = left.values.to_numpy().view(np.uint64)
            right = right.values.to_numpy().view(np.uint64)
            step = max(_COMPARISONS_AT_ONCE // len(right), 1)
            nodes = roots = np.empty(0, np.int64)
            for start in range(0, len(left), step):
                matches = np.flatnonzero(
                    np.bitwise_count(left[start : start + step, None] ^ right) <= radius
                )
                if len(matches):
                    src = start + matches // len(right)
                    dst = len(left) + matches % len(right)
                    nodes, roots = compute_star_edges(
                        np.append(nodes, src),
                        np.append(roots, dst),
                        len(left) + len(right),
                    )
            fingerprints = np.append(left, right).view(np.int64)
            if (is_distinct := fingerprints[nodes] != fingerprints[roots]).any():
                yield pa.record_batch(
                    {
                        "node": fingerprints[nodes[is_distinct]],
                        "root": fingerprints[roots[is_distinct]],
                    }
                )
