"""Group linked values into near-duplicate clusters using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgermill.operators.components import connected_components
from ledgermill.operators.joins import salted_join
from ledgermill.sources.scratch import materialize


def with_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first`` with ``leader``, the minimum ``first`` in its connected component.

    ``nodes`` has one row per ``node``, a key shared by exact duplicates, and ``first`` identifies the
    first of those duplicates. ``edges`` has two columns of node keys.
    """
    labelled = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labelled = materialize(labelled, "groups")
    representatives = labelled.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_join(labelled.drop("first"), representatives, ["root"]).drop("root")
