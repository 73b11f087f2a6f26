"""Deduplicate passages across a corpus using sliding windows of lines.

Every window of consecutive lines is hashed, and one aggregation finds the first occurrence of each hash.
Each document is joined to the positions of its first occurrences; all its other windows are duplicates.
The window hash is never a join key, and partial aggregation reduces a window found in every document
to one row per task before the shuffle. The texts themselves are shuffled once, by document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermill.functions.columns import pushdown_barrier
from ledgermill.llm.columns import ROW, digest, let, pack, id_sort_key, unpack
from ledgermill.operators.joins import salted_join

_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove lines covered by a duplicate of an earlier window, keeping every row.

    Lines are split on line feeds and trimmed before comparison. A window is ``window_lines`` consecutive
    lines, ignoring blank ones. Its first occurrence is the earliest one in the document with the smallest
    id; duplicates within a document also count. Overlapping or adjacent duplicate windows merge into one
    span, which is removed in full even if it overlaps a first occurrence.

    ``removed_spans`` lists the zero-based first and last line of each span, and ``n_removed_lines`` counts
    their lines; both replace any columns with those names. Texts that are null, empty or shorter than a
    window are unchanged, and a text with every line removed becomes empty. Long texts are not truncated.
    Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are treated
    as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    rows = pack(docs, doc=digest(id_column, text_column))
    text = col(ROW)[text_column]

    windows = let(
        _non_blank_lines(split(text, "\n"))["hash"],
        lambda hashes: transform(
            _window_starts(hashes, window_lines),
            lambda i: F.slice(hashes, i + 1, window_lines),
        ),
    )
    first_occurrences = (
        rows.select(
            col(ROW)[id_column].alias("id"),
            "doc",
            posexplode(windows).alias("start", "hashes"),
        )
        .groupBy(digest("hashes"))
        .agg(F.min(id_sort_key(col("id"), "doc", "start")).alias("first"))
        .groupBy(col("first.doc").alias("doc"))
        .agg(collect_list("first.start").alias("first_starts"))
    )

    joined = salted_join(
        rows,
        first_occurrences.hint("shuffle_hash"),
        ["doc"],
        "left",
        telltale=col(ROW)[id_column],
    )
    first_starts = coalesce("first_starts", array().cast("array<int>"))
    spans = let(
        _non_blank_lines(split(text, "\n")),
        lambda lines: _repeated_spans(lines, first_starts, window_lines),
    )
    with_spans = joined.select(
        ROW, pushdown_barrier(coalesce(spans, array()).alias("spans"))
    )
    cleaned_text = let(
        split(text, "\n"), lambda lines: _remove_spans(lines, col("spans"))
    )
    n_removed = aggregate(
        "spans",
        lit(0),
        lambda acc, span: acc + span["last_line"] - span["first_line"] + 1,
    )
    return unpack(
        with_spans,
        {
            text_column: when(size("spans") > 0, cleaned_text).otherwise(text),
            "removed_spans": "spans",
            "n_removed_lines": n_removed.cast("long"),
        },
    )


def _non_blank_lines(lines: Column) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line."""
    stripped = transform(lines, lambda line: btrim(line, lit(_WHITE_SPACE)))
    hashed_lines = transform(
        stripped,
        lambda line, i: when(
            line != "", struct(i.alias("number"), xxhash64(line).alias("hash"))
        ),
    )
    return array_compact(hashed_lines)


def _window_starts(lines: Column, window_lines: int) -> Column:
    """Return the zero-based start position of every complete window."""
    last_start = size(lines) - window_lines
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _repeated_spans(lines: Column, first_starts: Column, window_lines: int) -> Column:
    """Return the merged line ranges of duplicate windows, i.e. those whose start is not in ``first_starts``."""

    def merge_windows(duplicates: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            return F.filter(
                duplicates,
                lambda start, i: coalesce(
                    F.abs(get(duplicates, i + offset) - start) > window_lines, lit(True)
                ),
            )

        return zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first_window, last_window: struct(
                lines[first_window]["number"].alias("first_line"),
                lines[last_window + window_lines - 1]["number"].alias("last_line"),
            ),
        )

    return let(
        array_except(_window_starts(lines, window_lines), first_starts), merge_windows
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``."""
    starts = array_prepend(
        transform(spans["last_line"], lambda last_line: last_line + 1), 0
    )
    ends = array_append(spans["first_line"], size(lines))
    retained_segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_segments), "\n")
