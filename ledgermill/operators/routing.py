"""Route uploads to the raw zone based on storage notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from ledgermill.functions.columns import pushdown_barrier
from ledgermill.functions.message_body import parse_body, decode_body, variant_to_string
from ledgermill.functions.object_names import is_export, is_placeholder, pending_path

OBJECT_KEY = ["bucket_name", "object_name"]

# Decisions for messages that do not identify an object.
INVALID_MESSAGE_DECISIONS = ("no_data", "decode_failed", "missing_identity")


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Parse and classify each notification independently. Supports batch and streaming input.

    Returns ``message_id, publish_time, bucket_name, object_name, decision``. The bucket and object names
    come from the attributes. If either is missing or empty, both are read from the body. The decision is
    one of ``INVALID_MESSAGE_DECISIONS`` (with null bucket and object names), ``ignored`` for placeholders,
    ``rejected`` for extensions other than ``.csv``, or ``accepted``.
    """
    has_attributes = expr(
        "coalesce(attributes['bucketId'] <> '' AND attributes['objectId'] <> '', false)"
    )
    body = col("body")
    key_columns = {
        field: when(has_attributes, col("attributes")[attribute]).otherwise(
            variant_to_string(body[field])
        )
        for field, attribute in (("bucket", "bucketId"), ("name", "objectId"))
    }
    parsed_df = (
        notifications.withColumn("text", when(~has_attributes, decode_body("data_b64")))
        .withColumn("body", parse_body("text"))
        .withColumns(key_columns)
    )
    has_object_key = expr("bucket IS NOT NULL AND name IS NOT NULL")
    name_decision = (
        when(is_placeholder("name"), "ignored")
        .when(is_export("name"), "accepted")
        .otherwise("rejected")
    )
    routing_columns = pushdown_barrier(
        when(has_object_key, col("bucket")).alias("bucket_name"),
        when(has_object_key, col("name")).alias("object_name"),
        when(has_object_key, name_decision)
        .when(expr("data_b64 IS NULL OR data_b64 = ''"), "no_data")
        .when(body.isNull(), "decode_failed")
        .otherwise("missing_identity")
        .alias("decision"),
    )
    return parsed_df.select("message_id", "publish_time", routing_columns)


def parse_unique_messages(notifications: DataFrame) -> DataFrame:
    """Parse and deduplicate notifications. Redeliveries are exact copies, so ``distinct`` is sufficient."""
    return parse_notifications(notifications).distinct()


def route_messages(notifications: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the final decision for each message, with a ``destination`` for those that are ``routed``.

    An object can be moved only once. Its earliest accepted message is routed if the object exists in
    the listing; all other accepted messages are marked ``source_missing``. A listing without
    ``bucket_name`` represents a single folder shared by all buckets.
    """
    messages_df = parse_unique_messages(notifications)
    join_keys = [name for name in OBJECT_KEY if name in listing.columns]
    moves_df = (
        messages_df.filter("decision = 'accepted'")
        .groupBy(*join_keys)
        .agg(F.min(struct("publish_time", "message_id")).alias("earliest"))
        .join(listing, join_keys, "left_semi")
        .select("earliest.message_id", pending_path("object_name").alias("destination"))
    )
    decision = (
        when(isnotnull("destination"), "routed")
        .when(col("decision") == "accepted", "source_missing")
        .otherwise(col("decision"))
    )
    return messages_df.join(moves_df, "message_id", "left").select(
        "message_id", *OBJECT_KEY, decision.alias("decision"), "destination"
    )
