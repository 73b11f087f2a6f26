"""Tests for routing decisions. All messages, including the malformed ones, are synthetic."""

from ledgermill.operators.routing import parse_notifications
from ledgermill.plans.routing import plan_moves
from ledgermill.schema import LISTING_SCHEMA, NOTIFICATION_SCHEMA
from ledgermill.sources.tables import Table
from tests.builders import day, encoded, make_df, listed, notification
from tests.comparison import values


def test_each_message_gets_first_matching_decision(spark):
    cases = [
        ({"name": "a.csv", "body": "never read"}, "accepted"),
        ({"name": "A.CSV"}, "accepted"),
        ({"name": "a.csv "}, "rejected"),
        ({"name": "a.KEEP"}, "rejected"),
        ({"name": "a.csv/"}, "ignored"),
        ({"name": "in/.keep"}, "ignored"),
        ({"name": ""}, "no_data"),
        ({"body": ""}, "no_data"),
        ({"body": "not base64!"}, "decode_failed"),
        ({"body": encoded(b"\xff\xfe")}, "decode_failed"),
        ({"body": encoded("[]")}, "decode_failed"),
        ({"body": encoded("{'bucket': 'b', 'name': 'a.csv'}")}, "decode_failed"),
        ({"body": encoded('{"bucket": "b", "name": "a.csv"}}')}, "decode_failed"),
        ({"body": encoded({})}, "missing_identity"),
        ({"body": encoded({"bucket": "b", "name": 7})}, "missing_identity"),
        ({"body": encoded({"bucket": "b", "name": "é.csv"})}, "accepted"),
    ]
    messages = [
        notification(message_id, **fields)
        for message_id, (fields, _) in enumerate(cases)
    ]
    decisions = values(
        parse_notifications(make_df(spark, messages, NOTIFICATION_SCHEMA)),
        "message_id",
        "decision",
    )
    assert decisions == [
        (message_id, decision) for message_id, (_, decision) in enumerate(cases)
    ]


def test_body_overrides_both_attributes_when_one_is_empty(spark):
    message = notification(
        1, "ignored.csv", bucket="", body=encoded({"bucket": "b", "name": "body.csv"})
    )
    parsed_df = parse_notifications(make_df(spark, [message], NOTIFICATION_SCHEMA))
    assert values(parsed_df, "bucket_name", "object_name") == [("b", "body.csv")]


def test_plan_moves_deduplicates_objects_and_logs_refusals(spark, tmp_path):
    earliest_message = notification(2, "sub/a.csv", at=day(1))
    messages = [
        notification(1, "sub/a.csv", at=day(2)),
        earliest_message,
        earliest_message,
        notification(3, "gone.csv"),
        notification(4, "notes.txt"),
        notification(5, "sub/"),
        notification(6),
    ]
    listing_df = make_df(
        spark,
        [listed("sub/a.csv"), listed("notes.txt"), listed("gone.csv", "other")],
        LISTING_SCHEMA,
    )
    moves = Table(spark, f"{tmp_path}/moves")
    refusals = Table(spark, f"{tmp_path}/refusals")

    plan_moves(
        make_df(spark, messages, NOTIFICATION_SCHEMA), listing_df, moves, refusals
    )

    assert values(moves.read(), "message_id", "object_name", "destination") == [
        (2, "sub/a.csv", "pending/sub/a.csv")
    ]
    assert values(refusals.read(), "message_id", "decision") == [
        (1, "source_missing"),
        (3, "source_missing"),
        (4, "rejected"),
        (6, "no_data"),
    ]
