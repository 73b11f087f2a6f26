"""Exact token counting, with very long documents split into overlapping chunks across tasks.

Each chunk is encoded with offsets and reports its anchors: the tokens near its two boundaries, keyed by
token id and document offset. Adjacent chunks are spliced at a shared anchor.

The splice is exact. Anchors are beyond the tokenizer's context range (``Vocabulary.reach``) from both
chunk edges, so both chunks pre-tokenize the surrounding text into the same words as the full document.
Within a word, a token sequence is the BPE encoding if and only if each adjacent pair is the encoding of
its own text, and every pair in the spliced sequence comes from one of the chunks. If two chunks share no
anchor, as in a long run of one character, the document is retried with a larger overlap.
"""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    col,
    count,
    lead,
    map_keys,
    try_element_at,
    when,
)

from ledgermill.llm.batches import map_texts
from ledgermill.llm.columns import ROW, unpack
from ledgermill.llm.long_texts import (
    TEXT_KEY,
    restore_duplicates,
    split_by_length,
    distribute_chunks,
)
from ledgermill.llm.vocabulary import Vocabulary
from ledgermill.operators.joins import LookupTable
from ledgermill.sources.scratch import materialize_with_metrics

_WIDENING = 16

# Maps each anchor to the number of this chunk's tokens that belong to the adjacent chunk if spliced there.
_ANCHORS = pa.map_(pa.int64(), pa.int64())
_CHUNK = pa.struct({"tokens": pa.int64(), "head": _ANCHORS, "tail": _ANCHORS})


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each row's ``keep`` columns and ``n_tokens``, the token count of its full text.

    Null and empty texts count as 0, and a special token string within a text counts as 1. Texts of up to
    ``chunk_chars`` form a single chunk. Longer texts are split every ``chunk_chars``, with each chunk initially
    extending ``overlap_chars`` past its boundaries; neither setting affects the result. Null and duplicate
    values in ``keep`` are preserved, an existing ``n_tokens`` column is replaced, and other columns are
    ignored. Empty input returns no rows.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunks and overlaps need at least one character")

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(vocabulary.encode(texts)).cast(pa.int64())

    short_docs, long_docs = split_by_length(
        docs, keep, text_column, chunk_chars if vocabulary.is_local else None
    )
    counts = short_docs.select(
        ROW, map_texts(count_unchunked, "text", "long").alias("tokens")
    )
    while True:
        # Keep a chunk's two overlap regions disjoint. Retries terminate because one chunk eventually holds the document.
        spliced = _splice(
            long_docs, vocabulary, max(chunk_chars, 2 * overlap_chars), overlap_chars
        )
        spliced, metrics = materialize_with_metrics(
            spliced, "token-counts", aligned=count("tokens")
        )
        counts = counts.unionByName(
            restore_duplicates(spliced.filter("tokens IS NOT NULL"))
        )
        if metrics["aligned"] == metrics["rows"]:
            return unpack(counts, {"n_tokens": "tokens"})
        unaligned = spliced.filter("tokens IS NULL").select("text_digest").distinct()
        long_docs = LookupTable(unaligned, ["text_digest"]).join_to(
            long_docs, "left_semi"
        )
        overlap_chars *= _WIDENING


def _splice(
    long: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Return ``TEXT_KEY, tokens`` per long text; ``tokens`` is null if any adjacent chunks share no anchor."""

    def iter_chunk_bounds(length: int) -> Iterator[tuple[int, int]]:
        for boundary in range(0, max(length - overlap, 1), stride):
            yield max(boundary - overlap, 0), boundary + stride + overlap

    @arrow_udf("tokens long, head map<long, long>, tail map<long, long>")
    def summarise_chunks(
        texts: pa.Array, starts: pa.Array, indices: pa.Array
    ) -> pa.Array:
        chunks = zip(texts, starts.to_pylist(), indices.to_pylist(), strict=True)
        summaries = [
            _summarise_chunk(
                vocabulary,
                text.as_py(),
                start,
                (index * stride, (index + 1) * stride),
                overlap,
            )
            for text, start, index in chunks
        ]
        return pa.array(summaries, _CHUNK)

    chunks = distribute_chunks(long, iter_chunk_bounds).withColumn(
        "chunk", summarise_chunks("piece", "start", "number")
    )
    next_head = lead("head").over(Window.partitionBy(*TEXT_KEY).orderBy("number"))
    chunk_pairs = chunks.select(*TEXT_KEY, "number", "chunk.*").withColumn(
        "next_head", next_head
    )
    anchor = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    overlap_tokens = try_element_at("tail", anchor) + try_element_at(
        "next_head", anchor
    )
    net_tokens = col("tokens") - when(col("next_head").isNull(), 0).otherwise(
        overlap_tokens
    )
    total = when(count("own") == count("*"), F.sum("own"))
    return (
        chunk_pairs.withColumn("own", net_tokens)
        .groupBy(*TEXT_KEY)
        .agg(total.alias("tokens"))
    )


def _summarise_chunk(
    vocabulary: Vocabulary,
    chunk: str,
    start: int,
    boundaries: tuple[int, int],
    overlap: int,
) -> dict:
    """Return the token count and head and tail anchors of the chunk at character offset ``start`` in its document."""
    encoding = vocabulary.tokenizer.encode(chunk, add_special_tokens=False)
    ids = encoding.ids
    starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    # Offsets are in characters, so they cannot locate a token that starts inside a multi-byte character.
    is_char_aligned = starts >= np.append(0, ends[:-1])

    def find_anchors(boundary: int) -> Iterator[tuple[int, int]]:
        for index in np.flatnonzero(
            is_char_aligned
            & (np.abs(start + starts - boundary) < overlap - vocabulary.reach)
        ).tolist():
            is_combining_mark = unicodedata.category(chunk[starts[index]]).startswith(
                "M"
            )
            if (
                not is_combining_mark
                and start + ends[index] < boundary + overlap - vocabulary.reach
            ):
                yield int(start + starts[index]) << 32 | ids[index], index

    return {
        "tokens": len(ids),
        "head": dict(find_anchors(boundaries[0])),
        "tail": {
            anchor: len(ids) - index for anchor, index in find_anchors(boundaries[1])
        },
    }
