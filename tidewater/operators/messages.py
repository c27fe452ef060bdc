"""Topic messages: decode, parse, validate the key, classify rejects.

All steps are narrow (no shuffle); callers dedupe positions where a row landed
twice must count once, after projecting to the columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.ids import is_uuid
from tidewater.functions.payload import is_blank_value, is_corrupt, parse_payload, payload_text
from tidewater.schemas import FLAT_FIELDS, POSITION, VALUE_FIELDS

# Reasons a message cannot be stored, in the order they are checked.
REJECT_REASONS = ["null_value", "corrupt", "null_id", "bad_id"]


def decode_messages(messages: DataFrame, keep_payload: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Parse each message's value into the 12 flat fields.

    The parse sits behind a one-element ``explode`` so that filters on parsed
    fields are not pushed below it, which would parse every payload twice.

    Returns topic, partition, offset, kafka_ts, the 12 fields, ``corrupt``
    (non-empty text holding no JSON object), ``blank`` (NULL or empty value),
    columns ``also`` and, with ``keep_payload``, the value as text.
    """
    staged = messages.select(
        *POSITION,
        F.col("timestamp").alias("kafka_ts"),
        is_blank_value(F.col("value")).alias("blank"),
        payload_text(F.col("value")).alias("_text"),
        *also,
    ).withColumn("_parsed", F.explode(F.array(parse_payload(F.col("_text")))))
    staged = staged.withColumn("corrupt", is_corrupt(F.col("_text"), F.col("_parsed")))
    # A payload without a JSON object yields no fields, even if a parser kept
    # the fields it read before the fault.
    fields = [F.when(~F.col("corrupt"), F.col("_parsed").getField(f)).alias(f) for f in FLAT_FIELDS]
    out = [*POSITION, "kafka_ts", *fields, "corrupt", "blank", *also]
    if keep_payload:
        out.append(F.col("_text").alias("payload"))
    return staged.select(*out)


def reject_reason(blank: Column, corrupt: Column, raw_id: Column) -> Column:
    """First failing check, or NULL for a storable message."""
    return (
        F.when(blank, F.lit("null_value"))
        .when(corrupt, F.lit("corrupt"))
        .when(raw_id.isNull(), F.lit("null_id"))
        .when(~is_uuid(raw_id), F.lit("bad_id"))
    )


def classify_messages(decoded: DataFrame) -> DataFrame:
    """Add ``raw_id`` (as parsed), ``id`` (lower-cased key, NULL unless valid),
    ``valid`` and ``reason``."""
    return (
        decoded.withColumn("raw_id", F.col("id"))
        .withColumn("valid", is_uuid(F.col("raw_id")))
        .withColumn("id", F.when(F.col("valid"), F.lower(F.col("raw_id"))))
        .withColumn("reason", reject_reason(F.col("blank"), F.col("corrupt"), F.col("raw_id")))
    )


def valid_versions(messages: DataFrame) -> DataFrame:
    """Storable messages as versions: id (the key), the 11 value fields and the
    version position kafka_ts, partition, offset."""
    return (
        classify_messages(decode_messages(messages))
        .where(F.col("valid"))
        .select("id", *VALUE_FIELDS, "kafka_ts", "topic", "partition", "offset")
    )


def version_order(ts: Column, partition: Column, offset: Column) -> Column:
    """Message order (timestamp, partition, offset) as one comparable struct."""
    return F.struct(ts.alias("ts"), partition.alias("partition"), offset.alias("offset"))
