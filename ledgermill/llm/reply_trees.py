"""Extract branches from reply trees using only DataFrame operations.

A message has a ``conv_id``, a ``message_id`` within that conversation, the ``parent_id`` that it replies
to and a ``score``. Self-joins trace every leaf back to its root by pointer jumping: each join doubles the
distance covered, so a thread of 1,000 replies takes ten joins. Paths are stored as three numbers per
message, and the traversal never reads message text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    try_avg,
    when,
)

from ledgermill.operators.joins import salted_join
from ledgermill.sources.scratch import materialize, materialize_with_metrics

MESSAGE_KEY = "message"

# Skew threshold: a message shared by at most this many paths is not a hot join key.
_SMALL_PATH_COUNT = 1000


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert each distinct ``conv_id, turn`` to a reply to the previous turn, with ``turn`` as its id (nulls last)."""
    turn_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("message_id"))
    messages = turns.select("conv_id", col("turn").alias("message_id")).distinct()
    return messages.withColumns(
        {"parent_id": lag("message_id").over(turn_window), "score": lit(0.0)}
    )


def message_key(id_column: str = "message_id") -> Column:
    """Build ``MESSAGE_KEY``, a null-safe composite join key that identifies a message across conversations."""
    return struct(
        col("conv_id").alias("conv_id"), col(id_column).alias("message_id")
    ).alias(MESSAGE_KEY)


def deduplicate_messages(messages: DataFrame, *content_columns: str) -> DataFrame:
    """Return one row per ``MESSAGE_KEY``, keeping the maximum ``(score, parent_id, *content_columns)``."""
    score = col("score").cast("double")
    finite_score = when(F.abs(score) < float("inf"), score).alias("score")
    parent_id = (
        col("parent_id")
        .try_cast(messages.schema["message_id"].dataType)
        .alias("parent_id")
    )
    best = F.max(struct(finite_score, parent_id, *content_columns)).alias("best")
    return messages.groupBy(message_key()).agg(best).select(MESSAGE_KEY, "best.*")


def select_best_branches(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return ``conv_id, branch, leaf_id, score, position, message_id`` per message on the top root-to-leaf paths.

    A path's score is the mean score of its messages, which avoids a bias towards longer paths. Null and
    non-finite scores are excluded, and unscored paths rank last. Ties go to the longer path, then the smaller
    leaf id. ``branch`` is the 1-based rank within the conversation; ``max_branches=None`` keeps all paths.

    A message whose parent is null, missing or itself is a root. Messages in or below a longer cycle never
    reach a root and are dropped. Duplicate message ids resolve to the highest-scoring row. A null ``conv_id``
    or ``message_id`` is treated as a regular id, except that a null ``message_id`` cannot be a parent.
    """
    if max_branches is not None and max_branches < 1:
        raise ValueError("at least one branch must be kept")
    nodes = _assign_node_ids(messages)
    parent_edges = nodes.selectExpr("node AS origin", "parent AS node").dropna()
    leaves = nodes.select("node", "conv_id").join(
        parent_edges.select("node").distinct(), "node", "left_anti"
    )
    leaves = materialize(leaves, "leaves")
    may_be_skewed = _max_rows_per_conversation(leaves) > _SMALL_PATH_COUNT

    def join_on_node(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            salted_join(left, right, ["node"])
            if may_be_skewed
            else left.join(right, "node")
        )

    steps = _trace_paths_to_root(
        leaves, parent_edges, _max_rows_per_conversation(nodes), join_on_node
    )
    paths = (
        join_on_node(steps, nodes)
        .groupBy("origin", "conv_id")
        .agg(
            F.max(when(col("distance") == 0, col("message_id"))).alias("leaf_id"),
            # Decimal sums are order-independent, which keeps ties deterministic across runs.
            try_avg(col("score").try_cast("decimal(32, 12)"))
            .cast("double")
            .alias("score"),
            count("*").alias("length"),
            count("parent").alias("replies"),
        )
        .filter("replies < length")
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("length"), "leaf_id"
    )
    ranked = paths.withColumn("branch", row_number().over(rank_window))
    top_paths = (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )
    path_nodes = join_on_node(steps, nodes.select("node", "message_id")).join(
        top_paths, "origin"
    )
    position = (col("length") - 1 - col("distance")).alias("position")
    return materialize(
        path_nodes.select(
            "conv_id", "branch", "leaf_id", "score", position, "message_id"
        ),
        "branches",
    )


def _assign_node_ids(messages: DataFrame) -> DataFrame:
    """Return one row per message, with surrogate key ``node`` and its parent's key as ``parent`` (null for roots)."""
    deduplicated = deduplicate_messages(messages).select(
        f"{MESSAGE_KEY}.*", "parent_id", "score"
    )
    # Materialize to keep the generated ids stable. Results do not depend on which id a message gets.
    with_ids = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id()), "messages"
    )
    parents = with_ids.dropna(subset="message_id").select(
        message_key(), col("node").alias("parent")
    )
    children = with_ids.select(message_key("parent_id"), "message_id", "score", "node")
    joined = salted_join(children, parents, [MESSAGE_KEY], "left")
    nodes = joined.selectExpr(
        "node",
        "nullif(parent, node) AS parent",
        f"{MESSAGE_KEY}.conv_id",
        "message_id",
        "score",
    )
    return materialize(nodes, "messages")


def _max_rows_per_conversation(df: DataFrame) -> int:
    return df.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0


def _trace_paths_to_root(
    leaves: DataFrame,
    parent_edges: DataFrame,
    max_messages: int,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return ``origin, node, distance`` for every message on the path from each leaf (``origin``) to its root.

    Before each join, ``steps`` covers all distances below ``stride``, and ``jumps`` maps each message to its
    ancestor ``stride`` levels up. Joining both to ``jumps`` doubles their range. An unmatched step is too
    close to its root to match a longer jump, so it leaves the frontier. Only cycles still have jumps once
    the stride exceeds the size of the largest conversation.
    """
    steps = frontier = leaves.selectExpr("node AS origin", "node", "0L AS distance")
    jumps, stride, has_jumps = parent_edges, 1, True
    while has_jumps and stride < max_messages:
        # Represent jumps as steps with a null distance so that one join advances both.
        combined = frontier.unionByName(jumps, allowMissingColumns=True)
        matched = join_fn(combined, jumps.selectExpr("origin AS node", "node AS above"))
        matched, metrics = materialize_with_metrics(
            matched, "paths", steps=count("distance")
        )
        advanced = matched.selectExpr(
            "origin", "above AS node", f"distance + {stride} AS distance"
        )
        steps = steps.unionByName(advanced.filter("distance IS NOT NULL"))
        frontier = (
            matched.drop("above").unionByName(advanced).filter("distance IS NOT NULL")
        )
        jumps = advanced.filter("distance IS NULL")
        stride = 2 * stride
        has_jumps = metrics["rows"] > metrics["steps"]
    return steps
