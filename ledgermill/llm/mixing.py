"""Sample a corpus to target mixture weights using only DataFrame operations.

The token budget is allocated top-down over a hierarchy, such as domain, language and source. Budget a
node cannot use is redistributed to its siblings first, and only then to the siblings of its ancestors.
Each leaf then samples its documents epoch by epoch, with a different seeded order per epoch, until it
reaches its budget. Only token counts and hashes are shuffled to find that cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from ledgermill.functions.columns import as_column
from ledgermill.llm.columns import pack, unpack
from ledgermill.operators.joins import LookupTable
from ledgermill.sources.scratch import materialize


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: the column that assigns documents to nodes, and the relative sibling weights.

    Each key in ``weights`` is a node name, or a tuple with the full path for a weight that applies under
    only one parent. All other nodes, including null, use ``default``. A weight of 0 excludes the subtree.
    """

    by: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        path_cases, name_cases = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                path_cases.append(when(path == lit(list(key)), float(weight)))
            else:
                name_cases.append(when(element_at(path, -1) == key, float(weight)))
        return coalesce(*path_cases, *name_cases, lit(float(self.default)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    *,
    budget: int | None = None,
    max_epochs: float = 1.0,
    tokens: Column | str | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sampled document and epoch, adding or replacing ``epoch`` (zero-based) and ``n_tokens``.

    ``budget`` is the target token count and defaults to the corpus total. Each leaf contributes at most
    ``max_epochs`` times its tokens, so the output is smaller if the corpus cannot fill the budget.
    ``tokens`` is each document's token count and defaults to its word count. Documents are never
    truncated, so a leaf may exceed its budget by less than the size of its last document.

    A null name is treated as a regular node. Documents with no tokens, such as null and empty texts, are
    never sampled. The order within an epoch depends only on the seed, id and text; rows that match on
    these all count toward the budget and are included or excluded together. Empty input returns no rows.
    """
    if not levels or max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "a mix needs a level, a positive number of epochs and a budget that is not negative"
        )
    token_count = (
        regexp_count(text_column, lit(r"\S+")) if tokens is None else as_column(tokens)
    )
    rows = pack(
        docs,
        path=array(*[as_column(level.by).cast("string") for level in levels]),
        identity=xxhash64(lit(seed), id_column, text_column),
        tokens=token_count.cast("long"),
        has_tokens=(
            col(text_column).rlike(r"\S")
            if tokens is None
            else token_count.cast("long") > 0
        ),
    ).filter("has_tokens")
    doc_sizes = materialize(rows.select("path", "identity", "tokens"), "token-counts")
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("tokens").alias("supply"), count("*").alias("docs")
    )
    leaves = materialize(leaves, "leaves")

    plan = leaves.join(
        allocate_token_budget(leaves, levels, budget, max_epochs), "path"
    ).selectExpr(
        "path",
        "docs",
        "budget div supply AS whole_epochs",
        "budget % supply AS remainder",
    )
    plan = LookupTable(plan, ["path"])
    cutoffs = LookupTable(
        plan.table.join(_compute_sampling_cutoffs(doc_sizes, plan), "path", "left"),
        ["path"],
    )
    n_epochs = col("whole_epochs") + when(
        _sampling_key() <= col("last_draw"), 1
    ).otherwise(0)
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs.cast("int") - 1))
    return unpack(
        cutoffs.join_to(rows).withColumn("epoch", explode(epochs)),
        {"epoch": "epoch", "n_tokens": "tokens"},
    )


def allocate_token_budget(
    leaves: DataFrame, levels: Sequence[MixLevel], budget: int | None, max_epochs: float
) -> DataFrame:
    """Return ``path, budget`` with an integer token budget per leaf, given its ``path`` and token ``supply``."""
    active_leaves = leaves.withColumn("capacity", floor(col("supply") * max_epochs))
    for depth, level in enumerate(levels, 1):
        active_leaves = active_leaves.filter(
            level.weight_of(F.slice("path", 1, depth)) > 0
        )

    def allocate_level(depth: int) -> DataFrame:
        nodes = active_leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        weight = levels[depth - 1].weight_of(col("path"))
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        if depth > 1:
            return _allocate_among_siblings(
                nodes.join(
                    allocate_level(depth - 1).toDF("parent", "available"), "parent"
                )
            )
        total_budget = (
            leaves.agg(F.sum("supply")).scalar() if budget is None else lit(budget)
        )
        return _allocate_among_siblings(nodes.withColumn("available", total_budget))

    return allocate_level(len(levels))


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: each sibling gets the same tokens per unit of weight, capped at its capacity.

    Siblings are sorted by the rate at which they saturate. For each one, assuming all earlier siblings are
    saturated gives a lower bound on the rate for the rest. One bound is exact, so the true rate is their maximum.
    """
    siblings = Window.partitionBy("parent")
    saturation_rate = col("capacity") / col("weight")
    ordered_window = siblings.orderBy(saturation_rate, "path")
    prefix_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = siblings.orderBy(saturation_rate.desc(), desc("path")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = (
        col("available") - F.sum("capacity").over(prefix_window) + col("capacity")
    )
    return (
        nodes.withColumn("rate", remaining_budget / F.sum("weight").over(suffix_window))
        .withColumn(
            "share",
            least(col("capacity"), col("weight") * F.max("rate").over(siblings)),
        )
        # Rounding the running sum keeps the total exact.
        .withColumn("through", floor(F.sum("share").over(prefix_window) + 0.5))
        .select(
            "path",
            (col("through") - lag("through", 1, 0).over(ordered_window)).alias(
                "budget"
            ),
        )
    )


def _sampling_key() -> Column:
    """Return the hash that orders documents within their leaf's final, partial epoch."""
    return xxhash64("identity", "whole_epochs")


def _compute_sampling_cutoffs(doc_sizes: DataFrame, plan: LookupTable) -> DataFrame:
    """Return ``path, last_draw``: the sampling key at which each leaf's partial epoch exhausts its remaining budget.

    The keys of a leaf with n documents are split into sqrt(n) range buckets. Per-bucket token totals identify
    the bucket containing the cutoff, and only that bucket is sorted, so no task has to sort a large leaf.
    """
    bucket = floor((col("draw") / 2.0**64 + 0.5) * sqrt("docs"))
    keyed = (
        plan.join_to(doc_sizes)
        .filter("remainder > 0")
        .withColumn("draw", _sampling_key())
        .withColumn("range", bucket)
    )

    def find_cutoff(df: DataFrame, order_column: str) -> DataFrame:
        totals = df.groupBy("path", "remainder", order_column).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy(order_column)
        ) - col("tokens")
        remaining = totals.withColumn("remainder", col("remainder") - preceding_tokens)
        return remaining.filter("remainder BETWEEN 1 AND tokens").select(
            "path", order_column, "remainder"
        )

    cutoff_buckets = LookupTable(find_cutoff(keyed, "range"), ["path", "range"])
    cutoffs = find_cutoff(cutoff_buckets.join_to(keyed.drop("remainder")), "draw")
    return cutoffs.select("path", col("draw").alias("last_draw"))
