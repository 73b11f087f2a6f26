"""Command-line arguments, declared once and shared by all commands."""

import argparse
from datetime import UTC, date, datetime
from typing import get_args

from ledgermill.plans.models import MODELS
from ledgermill.plans.warehouse import TARGETS
from ledgermill.queries.catalog import QUERIES
from ledgermill.rules import DEFAULT_RULES, ThresholdScope
from ledgermill.sources.inputs import INPUT_SCHEMAS


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def month(text: str) -> date:
    """Parse a month such as ``2026-03`` and return its first day."""
    return date.fromisoformat(f"{text}-01")


def named_path(text: str) -> tuple[str, str]:
    """A name and a path, written as ``budget_ledger=/warehouse/silver``."""
    name, path = text.split("=", 1)
    return name, path


def input_table(text: str) -> tuple[str, str]:
    """Parse a ``named_path`` and validate that the name is a known input table."""
    table, path = named_path(text)
    if table not in INPUT_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"{table} is none of {', '.join(INPUT_SCHEMAS)}"
        )
    return table, path


def _path(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _flag(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


ARGUMENTS = {
    "--notifications": _path("Parquet table of storage notifications"),
    "--listing": _path("Parquet listing of the buckets"),
    "--moves": _path("table for the moves to carry out"),
    "--refusals": _path("table for the rejected and failed messages"),
    "--input-path": _path("folder of exports, or a pattern such as pending/*.csv"),
    "--move-files": _flag(
        "the input path is a raw zone: move its files from pending/ to processed/"
    ),
    "--output-table": _path("bronze table to write to"),
    "--load-time": {
        "type": instant,
        "help": "time of the load, by default now; later than all loads before it",
    },
    "--run-time": {
        "type": instant,
        "required": True,
        "help": "time of this run's load; the same time resumes it",
    },
    "--bronze": _path("bronze table"),
    "--by-name": _flag(
        "bronze is given by its name in the catalog, and any tool may have written it"
    ),
    "--landing-folder": _path(
        "folder that holds the uploads of all buckets, on the raw zone's store"
    ),
    "--warehouse": _path("folder that holds the namespaces of the models"),
    "--target": {
        "choices": TARGETS,
        "default": "prod",
        "help": "ci keeps all models in a namespace of their own",
    },
    "--full-refresh": _flag("rebuild the ledger and the archive from all of bronze"),
    "--empty": _flag("build on zero rows; needs --target ci"),
    "--select": {
        "nargs": "+",
        "choices": MODELS,
        "metavar": "MODEL",
        "help": "build only these models",
    },
    "--deviations": {
        "type": float,
        "default": DEFAULT_RULES.deviations,
        "help": "width of the outlier limit",
    },
    "--limit-scope": {
        "choices": get_args(ThresholdScope),
        "default": "batch",
        "help": "rows that set the outlier limit",
    },
    "--reject-missing-amount": _flag(
        "archive rows without an amount instead of dropping them"
    ),
    "--first": {"type": month, "required": True, "help": "first month, as 2026-01"},
    "--last": {"type": month, "required": True, "help": "last month, inclusive"},
    "--checkpoint": _path("shared folder in which the stream keeps its progress"),
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in '1 minute'; by default catch up and end",
    },
    "--output-dir": _path("folder for the resulting tables"),
    "--raw-zone": _path("folder that holds pending/, processing/ and processed/"),
    "--landing": {
        "type": named_path,
        "action": "append",
        "metavar": "BUCKET=PATH",
        "help": "a landing bucket to list",
    },
    "--ledger": _path("Parquet table with the ledger's columns, in any layout"),
    "--data-dir": {
        "metavar": "PATH",
        "help": "folder that holds the input tables as <table>.parquet",
    },
    "--table": {
        "type": input_table,
        "action": "append",
        "metavar": "NAME=PATH",
        "help": "path of an input table",
    },
    "--output": {
        "metavar": "PATH",
        "help": "store the whole result as a table instead of showing its first rows",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "how many rows to show",
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of the queries below"},
    "statement": {"help": "Spark SQL in which each stored model is a view"},
}

# Argument groups shared across commands.
WAREHOUSE_ARGS = ("--warehouse", "--target")
RULE_ARGS = ("--deviations", "--limit-scope", "--reject-missing-amount")
STREAM_ARGS = ("--checkpoint", "--every")
UPLOAD_ARGS = ("--landing-folder", "--raw-zone")
OUTPUT_ARGS = ("--output", "--show")
