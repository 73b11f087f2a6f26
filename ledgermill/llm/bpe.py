"""Distributed BPE encoding using a tree merge, and decoding.

A long text is recursively bisected, regardless of word boundaries, and the leaf chunks are encoded in separate
tasks. Their token ids are then merged up the same tree. A split only affects nearby tokens, so each merge
re-encodes a window across the boundary and widens it until both ends match the existing ids.

Matching is sufficient because a token sequence is the BPE encoding of a word if and only if each
adjacent pair is the encoding of its own text. Two encodings that share tokens at the same position can
therefore be spliced there, even in the middle of a word.
"""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

from ledgermill.functions.columns import as_column
from ledgermill.llm.batches import map_texts, run_bounds
from ledgermill.llm.columns import ROW, unpack
from ledgermill.llm.long_texts import (
    TEXT_KEY,
    restore_duplicates,
    split_by_length,
    distribute_chunks,
)
from ledgermill.llm.vocabulary import Vocabulary

# Enough tokens, even at one byte each, to cover the few characters of context that the pre-tokenizer uses.
_MIN_MATCHING_TOKENS = 16
_FIRST_WINDOW_CHARS, _WINDOW_GROWTH = 96, 4
_DECODE_BATCH_SIZE = 1 << 20


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    leaf_chars: int = 1 << 15,
) -> DataFrame:
    """Return each row's ``keep`` columns and ``token_ids``, identical to the tokenizer's output for the whole text.

    Null and empty texts produce no ids. Special token strings in a text are encoded as their ids. Texts of up
    to ``leaf_chars`` are encoded as a single chunk, and the result never depends on that size. Null or duplicate
    values in ``keep`` are passed through, a ``keep`` column named ``token_ids`` is replaced, and other columns
    are ignored. Empty input returns no rows.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf needs at least one character")

    @arrow_udf("array<int>")
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for leaves in batch:
                chunks = leaves.values.field("piece").to_pylist()
                ids = [leaf.values.to_numpy() for leaf in leaves.values.field("ids")]
                yield pa.array(
                    [merge_chunk_tokens(vocabulary, chunks, ids)], pa.list_(pa.int32())
                )

    short_df, long_df = split_by_length(
        docs_df, keep, text_column, leaf_chars if vocabulary.is_local else None
    )
    encoded_long_df = (
        distribute_chunks(long_df, lambda length: bisect_range(0, length, leaf_chars))
        .withColumn("ids", map_texts(vocabulary.encode, "piece", "array<int>"))
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_list(struct("number", "piece", "ids"))).alias("leaves"))
        .select(*TEXT_KEY, merge_leaves("leaves").alias("ids"))
    )
    encoded_short_df = short_df.select(
        ROW, map_texts(vocabulary.encode, "text", "array<int>").alias("ids")
    )
    return unpack(
        encoded_short_df.unionByName(restore_duplicates(encoded_long_df)),
        {"token_ids": "ids"},
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
            for start, end in run_bounds(np.cumsum(lengths) // _DECODE_BATCH_SIZE):
                yield vocabulary.decode(ids[start:end])

    return decode_batches(as_column(token_ids))


def bisect_range(start: int, end: int, leaf_chars: int) -> Iterator[tuple[int, int]]:
    """Recursively bisect a range, yielding subranges no longer than ``leaf_chars``."""
    if end - start <= leaf_chars:
        yield start, end
    else:
        yield from bisect_range(start, (start + end) // 2, leaf_chars)
        yield from bisect_range((start + end) // 2, end, leaf_chars)


def merge_chunk_tokens(
    vocabulary: Vocabulary, chunks: Sequence[str], ids: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the token ids of independently encoded chunks into the ids of their concatenated text."""
    if len(chunks) == 1:
        return ids[0]
    middle = len(chunks) // 2
    left_ids = merge_chunk_tokens(vocabulary, chunks[:middle], ids[:middle])
    right_ids = merge_chunk_tokens(vocabulary, chunks[middle:], ids[middle:])
    return _merge_chunk_pair(
        vocabulary,
        "".join(chunks[:middle]),
        left_ids,
        "".join(chunks[middle:]),
        right_ids,
    )


def _merge_chunk_pair(
    vocabulary: Vocabulary,
    left_text: str,
    left_ids: np.ndarray,
    right_text: str,
    right_ids: np.ndarray,
) -> np.ndarray:
    width = _FIRST_WINDOW_CHARS + vocabulary.reach
    # Each window is encoded twice, so once it covers half of the text it is cheaper to re-encode everything.
    while 2 * width < min(len(left_text), len(right_text)):
        tail = left_text[-width:]
        head = right_text[:width]
        if _has_base_characters(tail) and _has_base_characters(head):
            window_ids = vocabulary.ids_of(tail + head)
            left_alignment = _find_token_alignment(
                left_ids, vocabulary.ids_of(tail), window_ids
            )
            right_alignment = _find_token_alignment(
                right_ids[::-1], vocabulary.ids_of(head)[::-1], window_ids[::-1]
            )
            if left_alignment and right_alignment:
                (left_count, trim_start), (right_count, trim_end) = (
                    left_alignment,
                    right_alignment,
                )
                return np.concatenate(
                    [
                        left_ids[:left_count],
                        window_ids[trim_start : len(window_ids) - trim_end],
                        right_ids[len(right_ids) - right_count :],
                    ]
                )
        width *= _WINDOW_GROWTH
    return vocabulary.ids_of(left_text + right_text)


def _find_token_alignment(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the start offsets of a matching token run in ``chunk_ids`` and ``window_ids``, or None.

    ``overlap_ids`` is the standalone encoding of the chunk's tail. It ends where the chunk ends and starts
    where the window starts, so tokens that it shares with both are at the same position in the text.
    """
    suffix_length = _common_prefix_length(chunk_ids[::-1], overlap_ids[::-1])
    start = len(overlap_ids) - suffix_length
    return (
        (len(chunk_ids) - suffix_length, start)
        if _common_prefix_length(overlap_ids, window_ids) - start
        >= _MIN_MATCHING_TOKENS
        else None
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def _has_base_characters(text: str) -> bool:
    """Return False inside a run of combining marks, which Unicode normalisation may reorder over any distance."""
    return (
        sum(not unicodedata.category(character).startswith("M") for character in text)
        >= _MIN_MATCHING_TOKENS
    )
