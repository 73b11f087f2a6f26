"""Decode storage notification bodies without raising on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    nullif,
    regexp_replace,
    schema_of_variant,
    try_to_binary,
    try_validate_utf8,
    when,
)

_ENVELOPE_SCHEMA = "body struct<bucket: variant, name: variant>, _corrupt_record string"


def decode_body(data_b64: Column | str) -> Column:
    """Decode a body to text, returning null unless it is valid base64-encoded UTF-8."""
    stripped_b64 = regexp_replace(data_b64, r"[\r\n]", "")
    return try_validate_utf8(try_to_binary(stripped_b64, lit("base64")).cast("string"))


def parse_body(text: Column | str) -> Column:
    """Parse the ``bucket`` and ``name`` fields of a JSON object, returning null for any other input.

    The fields remain variants so that ``variant_to_string`` can distinguish strings from numbers.
    """
    # Spark's JSON parsers stop after the first value and ignore trailing content. Text that parses
    # when wrapped in both an object and an array is exactly one value.
    envelope = from_json(
        concat(lit('{"body":'), text, lit("}")),
        _ENVELOPE_SCHEMA,
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    value_count = json_array_length(concat(lit("["), text, lit("]")))
    return when(
        (value_count == 1) & envelope["_corrupt_record"].isNull(), envelope["body"]
    )


def variant_to_string(variant: Column) -> Column:
    """Return the variant's value if it is a non-empty string, otherwise null."""
    return when(
        schema_of_variant(variant) == "STRING", nullif(variant.cast("string"), lit(""))
    )
