"""Conversation formatting for fine-tuning, using only DataFrame operations.

A turn is serialized as ``### role: text</turn>`` followed by a newline. In roles and texts, every backslash
and the second character of every delimiter is escaped with a backslash. Content therefore cannot open or
close a turn, and unescaping restores the original.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    decode,
    encode,
    first,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from ledgermill.llm.columns import let, sanitize_text
from ledgermill.llm.reply_trees import (
    MESSAGE_KEY,
    to_reply_chains,
    select_best_branches,
    deduplicate_messages,
    message_key,
)
from ledgermill.operators.joins import salted_join

_OPENING, _AFTER_ROLE, _CLOSING = "### ", ": ", "</turn>\n"
_TEXT_ESCAPE_PATTERN = r"\\|(?<=#)#(?=#)|(?<=<)/(?=turn>)"
_ROLE_ESCAPE_PATTERN = rf"{_TEXT_ESCAPE_PATTERN}|(?<=:) "
_BRANCH_COLUMNS = ("branch", "leaf_id", "score")


def format_conversations(
    messages_df: DataFrame,
    *,
    branches: int | None = 1,
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Return ``conv_id, branch, leaf_id, score, formatted, loss_spans`` for each path from ``select_best_branches``.

    ``loss_spans`` is the loss mask: the zero-based ``start`` and ``length``, in code points of ``formatted``, of
    the escaped text of each turn whose role is in ``loss_roles``. Null roles and texts are treated as empty, and
    an empty text has a span of length 0. Paths are never truncated, so each must fit in one row. Columns other
    than the message columns, ``role`` and ``text`` are ignored. Empty input returns no rows.
    """
    positions_df = select_best_branches(messages_df, branches).select(
        message_key(), "conv_id", *_BRANCH_COLUMNS, "position"
    )
    content_df = deduplicate_messages(messages_df, "role", "text").select(
        MESSAGE_KEY, "role", "text"
    )
    return _format_paths(
        salted_join(positions_df, content_df, [MESSAGE_KEY]), loss_roles
    )


def format_turns(
    turns_df: DataFrame, *, loss_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """Format linear conversations, given as ``conv_id, turn, role, text`` rows, like ``format_conversations``.

    Null turns sort last, and ties are broken by role and then text. All rows are included, even duplicates.
    """
    path_position = struct(*_BRANCH_COLUMNS, "position").alias("place")
    positions_df = select_best_branches(to_reply_chains(turns_df)).select(
        "conv_id", col("message_id").alias("turn"), path_position
    )
    # Each conversation has a single path, so its turns can be matched to their positions in the task that formats it.
    # A join would shuffle the texts a second time.
    combined_df = turns_df.select("conv_id", "turn", "role", "text").unionByName(
        positions_df, allowMissingColumns=True
    )
    matched_position = first("place", ignorenulls=True).over(
        Window.partitionBy("conv_id", "turn")
    )
    matched_df = (
        combined_df.repartition("conv_id")
        .withColumn("found", matched_position)
        .filter("place IS NULL")
    )
    return _format_paths(
        matched_df.select("conv_id", "found.*", "role", "text"), loss_roles
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPENING) + 1)), _AFTER_ROLE, 2)
        return let(
            parts,
            lambda pair: struct(
                _unescape(pair[0]).alias("role"), _unescape(pair[1]).alias("text")
            ),
        )

    return transform(array_remove(split(formatted, _CLOSING), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_span(code_points: Column, span: Column) -> Column:
        # Start one character early, because the decoder would strip a leading U+FEFF as a byte order mark.
        sliced = substring(
            code_points,
            (4 * span["start"] - 3).cast("int"),
            (4 * span["length"] + 4).cast("int"),
        )
        return _unescape(substr(decode(sliced, "UTF-32"), lit(2)))

    # Use fixed-width UTF-32. In UTF-8, locating each span would require a scan from the start of the conversation.
    return let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )


def _format_paths(turns_df: DataFrame, loss_roles: Collection[str]) -> DataFrame:
    """Serialize each path from its turns, which must have ``position``, ``role`` and ``text`` columns."""
    header = concat(
        lit(_OPENING),
        _escape(sanitize_text("role"), _ROLE_ESCAPE_PATTERN),
        lit(_AFTER_ROLE),
    )
    text = sanitize_text("text")
    needs_escaping = (
        text.contains("\\")
        | text.contains(_OPENING.strip())
        | text.contains(_CLOSING.strip())
    )
    body = when(needs_escaping, _escape(text, _TEXT_ESCAPE_PATTERN)).otherwise(text)

    # If the window's keys included the floating-point score, the groupBy below could not reuse its shuffle.
    path_window = Window.partitionBy("conv_id", "branch").orderBy(
        "position", "role", "text"
    )
    cumulative_window = path_window.rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(length(header) + col("length") + len(_CLOSING)).over(
        cumulative_window
    ) - len(_CLOSING)
    spans_df = turns_df.withColumn("length", length(body).cast("long")).withColumn(
        "start", end - col("length")
    )
    formatted_turn = struct("start", concat(header, body, lit(_CLOSING)).alias("turn"))
    loss_span = when(col("role").isin(list(loss_roles)), struct("start", "length"))
    return spans_df.groupBy("conv_id", *_BRANCH_COLUMNS).agg(
        array_join(sort_array(collect_list(formatted_turn))["turn"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def _escape(text: Column, pattern: str) -> Column:
    return regexp_replace(text, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
