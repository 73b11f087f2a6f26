"""The routing job: turn storage notifications into planned file moves and a log of rejected or failed messages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgermill.concurrency import run_concurrently
from ledgermill.functions.object_names import RAW_ZONE_BUCKET
from ledgermill.operators.routing import OBJECT_KEY, route_messages
from ledgermill.sources.scratch import materialize
from ledgermill.sources.tables import Table


def plan_moves(
    notifications: DataFrame, listing: DataFrame, moves: Table, refusals: Table
) -> DataFrame:
    """Write planned moves to ``moves`` and rejected or failed messages to ``refusals``; return all decisions.

    Placeholders are excluded from both tables. A rejected upload stays in its landing bucket.
    """
    decisions_df = materialize(route_messages(notifications, listing), "decisions")
    routed_df = decisions_df.filter("decision = 'routed'").select(
        "message_id",
        *OBJECT_KEY,
        lit(RAW_ZONE_BUCKET).alias("destination_bucket"),
        "destination"
    )
    unroutable_df = decisions_df.filter("decision NOT IN ('routed', 'ignored')").drop(
        "destination"
    )
    run_concurrently(
        moves.spark,
        partial(moves.replace, routed_df),
        partial(refusals.replace, unroutable_df),
    )
    return decisions_df
