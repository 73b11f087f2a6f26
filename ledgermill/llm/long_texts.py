"""Split long texts into chunks distributed across tasks, without shuffling short texts."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    struct,
)

from ledgermill.llm.batches import map_texts
from ledgermill.llm.columns import ROW, digest

# Grouping key shared by all chunks of a long text. ``copies`` is the number of identical rows with that text.
TEXT_KEY = (ROW, "text_digest", "copies")

_CHUNKS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "piece": pa.string()}))


def split_by_length(
    docs: DataFrame,
    keep_columns: Sequence[str],
    text_column: str,
    max_bytes: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``ROW, text`` for texts of up to ``max_bytes`` bytes, and ``ROW, text, text_digest`` for longer ones."""
    row_struct = struct(*keep_columns).alias(ROW)
    rows = docs.select(row_struct, coalesce(col(text_column), lit("")).alias("text"))
    is_long = lit(False) if max_bytes is None else octet_length("text") > max_bytes
    return rows.filter(~is_long), rows.filter(is_long).withColumn(
        "text_digest", digest("text")
    )


def distribute_chunks(
    long_texts: DataFrame, bounds_fn: Callable[[int], Iterator[tuple[int, int]]]
) -> DataFrame:
    """Split each text into chunks and return them as ``TEXT_KEY, number, start, piece`` rows.

    ``bounds_fn`` maps a text's length to the character ranges of its chunks. A single shuffle both
    distributes the chunks and deduplicates identical rows.
    """

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            [(start, text[start:end]) for start, end in bounds_fn(len(text))]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, _CHUNKS_TYPE)

    chunks = map_texts(chunk_texts, "text", "array<struct<start: long, piece: string>>")
    exploded = long_texts.select(
        ROW, "text_digest", posexplode(chunks).alias("number", "cut")
    )
    flattened = exploded.select(ROW, "text_digest", "number", "cut.*")
    return flattened.groupBy(*flattened.columns).agg(count("*").alias("copies"))


def restore_duplicates(results: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times to undo deduplication, and drop the ``TEXT_KEY`` columns except ``ROW``."""
    exploded = results.withColumn("copies", explode(sequence(lit(1), "copies")))
    return exploded.drop("text_digest", "copies")
