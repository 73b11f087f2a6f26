"""Tests for reply trees and the chat template. All conversations are synthetic."""

import random
import re

from pyspark.sql.functions import array_join, col

from ledgermill.llm.chat import (
    format_conversations,
    format_turns,
    extract_loss_texts,
    parse_turns,
)
from ledgermill.llm.reply_trees import select_best_branches
from tests.comparison import collect_records, values
from tests.llm.corpus import table

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id int, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_path_texts(spark, rows, num_branches):
    """Return the texts along each selected path, keyed by conversation and branch. Each text is its message ID."""
    messages_df = table(
        spark,
        [(*ids, "user", str(ids[1]), score) for *ids, score in rows],
        MESSAGE_SCHEMA,
    )
    formatted_df = format_conversations(messages_df, branches=num_branches)
    paths_df = formatted_df.withColumn(
        "texts", array_join(parse_turns(col("formatted"))["text"], " ")
    )
    return {
        (conv_id, branch): texts
        for conv_id, branch, texts in values(paths_df, "conv_id", "branch", "texts")
    }


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    spans = col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(text).alias("turns"),
        extract_loss_texts(text, spans).alias("learned"),
    )
    return {
        row["conv_id"]: (
            [tuple(turn.values()) for turn in row["turns"]],
            row["learned"],
        )
        for row in collect_records(parsed_df)
    }


def test_ranks_branches_by_mean_score_then_length_then_leaf_id(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(15):
        parents = [
            None,
            *(
                rng.randrange(max(node - 4, 0), node)
                for node in range(1, rng.randint(1, 40))
            ),
        ]
        scores, paths = [float(rng.randint(0, 2)) for _ in parents], []
        for node, parent in enumerate(parents):
            paths.append([node] if parent is None else [*paths[parent], node])
            rows.append((conv_id, node, parent, scores[node]))
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): " ".join(map(str, path))
            for rank, path in enumerate(leaf_paths[:3], 1)
        }
    assert collect_path_texts(spark, rows, 3) == expected


def test_treats_orphans_as_roots_and_excludes_cycles(spark):
    rows = [
        (1, 1, 99, None),
        (1, 2, 1, float("nan")),
        (1, 3, 3, -5.0),
        (1, None, 3, None),
    ]
    rows += [(2, 1, 2, 9.0), (2, 2, 1, 9.0), (2, 3, 2, 9.0), (2, 4, None, 0.0)]
    rows += [
        (None, 1, None, 0.0),
        (None, 2, 1, 1.0),
        (None, 2, 1, 1.0),
        (None, 2, None, 0.5),
    ]
    assert collect_path_texts(spark, rows, None) == {
        (None, 1): "1 2",
        (1, 1): "3 None",
        (1, 2): "1 2",
        (2, 1): "4",
    }


def test_selects_highest_scoring_reply_among_thousands(spark):
    rows = [
        (1, 0, None, 0.0),
        *[
            (1, message_id, 0, float(message_id % 1000))
            for message_id in range(1, 3000)
        ],
    ]
    assert collect_path_texts(spark, rows, 1) == {(1, 1): "0 999"}


def test_selects_branches_without_text_column(spark):
    rows = [(1, 0, None, 0.0), (1, 1, 0, 1.0), (1, 2, 0, 2.0)]
    edges_df = table(
        spark, rows, "conv_id long, message_id long, parent_id long, score double"
    )
    assert values(select_best_branches(edges_df), "position", "message_id") == [
        (0, 0),
        (1, 2),
    ]


def test_deduplicates_messages_keeping_highest_score(spark):
    rows = [
        *[(1, 0, None, "user", "q", None)] * 2,
        (1, 1, 0, "assistant", "z", 1.0),
        (1, 1, 0, "assistant", "a", 2.0),
    ]
    messages_df = table(spark, rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS message", "2 AS node", "3 AS best", "4 AS position"
    )
    assert parse_formatted_chats(format_conversations(messages_df)) == {
        1: ([("user", "q"), ("assistant", "a")], ["a"])
    }


def test_template_delimits_turns_and_sets_loss_spans_on_assistant_text(spark):
    turns_df = table(
        spark,
        [(1, 1, "assistant", r"\### a: </turn>"), (1, 0, "user", "😀?")],
        TURN_SCHEMA,
    )
    (result,) = collect_records(format_turns(turns_df))
    assert (
        result["formatted"]
        == "### user: 😀?</turn>\n" + r"### assistant: \\#\## a: <\/turn></turn>" + "\n"
    )
    assert result["loss_spans"] == [{"start": 35, "length": 18}]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    delimiters = ["###", "### ", ": ", "</turn>", "</turn>\n"]
    fragments = [*delimiters, "#", "\\", "<", "/turn>", ":", " ", "\n", "﻿", "😀", "$1"]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 3, 4, 5, 8, 9, 300])
    }
    chats[99] = [("assistant", "#" * 500_000)]
    turns_df = table(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id in chats
            for i, turn in enumerate(chats[conv_id])
        ],
        TURN_SCHEMA,
    )
    formatted_df = format_turns(turns_df)
    expected = {
        conv_id: (
            chats[conv_id],
            [text for role, text in chats[conv_id] if role == "assistant"],
        )
        for conv_id in chats
    }
    assert parse_formatted_chats(formatted_df) == expected
    for conv_id, text in values(formatted_df, "conv_id", "formatted"):
        assert text.count("###") == text.count("</turn>") == len(chats[conv_id])


def test_orders_nulls_ties_and_duplicates_deterministically_and_ignores_extra_columns(
    spark,
):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    turns_df = table(
        spark, [*rows, *[(1, 0, "assistant", None)] * 2], TURN_SCHEMA
    ).selectExpr("*", "'x' AS score", "1 AS node")
    assert parse_formatted_chats(
        format_turns(
            turns_df.selectExpr("*", "1 AS origin", "2 AS position", "3 AS message")
        )
    ) == {
        None: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], []),
        1: ([("assistant", "")] * 2, ["", ""]),
    }


def test_turns_are_not_shuffled_after_computing_offsets(spark, capsys):
    format_turns(
        table(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")], TURN_SCHEMA)
    ).explain()
    plan_above_window, window, _ = capsys.readouterr().out.partition("Window")
    assert window and "Exchange" not in plan_above_window


def test_numbered_turn_texts_are_shuffled_once(spark, capsys):
    format_turns(
        table(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")], TURN_SCHEMA)
    ).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(shuffles) == 1 and "text#" in shuffles[0]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], MESSAGE_SCHEMA)).count() == 0
    assert format_turns(table(spark, [], TURN_SCHEMA)).count() == 0
