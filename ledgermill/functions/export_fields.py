"""Parse export lines: ISO-8859-1 text with tab-separated, optionally double-quoted fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    trim,
    when,
)

EXPORT_ENCODING = "ISO-8859-1"

# A decimal-point number with an optional exponent, or a non-finite value, optionally padded with spaces.
_NUMBER_PATTERN = r"^ *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity) *+\z"

# A quoted field up to, but excluding, its closing quote. A doubled quote is an escaped quote.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'


def is_number(text: Column | str) -> Column:
    """Return true if ``parse_amount`` can parse the text."""
    return rlike(text, lit(_NUMBER_PATTERN))


def parse_amount(text: Column | str) -> Column:
    """Parse an amount field as a double, returning null for decimal commas and other invalid input.

    A plain cast would also accept Java literals such as ``12d`` and ``0x1p4``.
    """
    return when(is_number(text), trim(text).cast("double"))


def has_content(line: Column | str) -> Column:
    """Return true if the line contains anything other than spaces and tabs."""
    return rlike(line, lit(r"[^ \t]"))


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Tabs inside quotes are not delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(lit("\t"), line), lit(rf"\t((?:{_QUOTED_PREFIX_PATTERN})?+[^\t]*+)"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, "\t"))


def unquote_field(field: Column) -> Column:
    """Unquote a raw field, returning null if the result is empty."""
    unquoted = regexp_replace(field, r'^"|"(")|"', "$1")
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def has_unclosed_quote(field: Column) -> Column:
    """Return true if a raw field starts with a quote that is never closed."""
    return field.rlike(rf"^{_QUOTED_PREFIX_PATTERN}\z")
