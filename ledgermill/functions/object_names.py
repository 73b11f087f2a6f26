"""Helpers for storage object names and raw-zone paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    endswith,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
)

RAW_ZONE_BUCKET = "raw-zone"

# The top-level prefix of a raw-zone path is the file's processing state.
PENDING = "pending"
PROCESSING = "processing"
PROCESSED = "processed"

_STATE_FOLDER_PATTERN = f"^({PENDING}|{PROCESSING}|{PROCESSED})/"


def is_placeholder(name: Column | str) -> Column:
    """Return true for directory placeholders: folder markers and ``.keep`` files."""
    return endswith(name, lit("/")) | endswith(name, lit(".keep"))


def is_export(name: Column | str) -> Column:
    """Return true if the name ends in ``.csv`` (case-insensitive)."""
    return substring(name, -4, 4).rlike(r"(?i)\.csv")


def pending_path(name: Column | str) -> Column:
    """Return the raw-zone destination path for an upload."""
    return concat(lit(f"{PENDING}/"), name)


def zone_state(path: Column | str) -> Column:
    """Extract the state prefix of a raw-zone path, or null if it has none."""
    return nullif(regexp_extract(path, _STATE_FOLDER_PATTERN, 1), lit(""))


def strip_state_prefix(path: Column | str) -> Column:
    """Strip the state prefix from a raw-zone path, leaving a name that is stable across states."""
    return regexp_replace(path, _STATE_FOLDER_PATTERN, "")
