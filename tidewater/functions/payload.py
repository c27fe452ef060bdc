"""Decoding and parsing of topic message payloads.

A payload is UTF-8 text holding one JSON object with the 12 flat-user fields.
Parsing is permissive, like a consumer that declares the schema and no options:
names match case-sensitively, unknown fields are ignored, a repeated key keeps
its last value, a number or object in a text field becomes its JSON text, single
quotes and text after the object are accepted, and an absent field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import FLAT_FIELDS

CORRUPT_COLUMN = "_corrupt_record"

_PARSE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in FLAT_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def payload_text(value: Column) -> Column:
    """Message bytes as text.  A plain cast never fails on invalid UTF-8."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse payload text into a struct of the 12 fields plus the raw text of a
    payload that held no JSON object (``_corrupt_record``)."""
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_blank_value(value: Column) -> Column:
    """True for a NULL or zero-length payload."""
    return value.isNull() | (F.length(value) == 0)


def is_corrupt(text: Column, parsed: Column) -> Column:
    """Non-empty text that does not hold one JSON object."""
    return (
        text.isNotNull()
        & (F.length(text) > 0)
        & (parsed.isNull() | parsed.getField(CORRUPT_COLUMN).isNotNull())
    )


def encode_payload(*fields: str) -> Column:
    """Serialise the named columns into a UTF-8 JSON object, nulls kept."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def parse_whole_json(text: Column) -> Column:
    """``text`` as a Variant, or null unless it is one JSON value and nothing else.

    Spark's parser stops after the first value.  Inside an array, before a
    closing mark, anything that follows the value breaks the array or its length."""
    mark = "end of text"
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == mark
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))
