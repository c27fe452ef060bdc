"""Jobs over the topic: parse, filter, validate, reject, latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.payload import parse_whole_json
from tidewater.operators.messages import classify_messages, decode_messages, valid_versions
from tidewater.operators.upsert import latest_per_key
from tidewater.schemas import FLAT_FIELDS, POSITION, VALUE_FIELDS
from tidewater.session import work_dir
from tidewater.sources.tables import distinct_positions, read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def parse_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message parsed into the 12 flat fields, with its broker
    time and position and whether its payload held no JSON object."""
    decoded = decode_messages(messages(spark, tables_dir))
    return distinct_positions(decoded).select(
        "partition", "offset", "kafka_ts", *FLAT_FIELDS, "corrupt"
    )


def null_id_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages whose id is not NULL (drops corrupt, empty and id-less payloads)."""
    return (
        parse_topic_messages(spark, tables_dir)
        .where(F.col("id").isNotNull())
        .select("partition", "offset", "kafka_ts", *FLAT_FIELDS)
    )


def validate_uuid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each message with an id: the raw id, its lower-cased key when it is a
    UUID, and whether it is one."""
    decoded = decode_messages(messages(spark, tables_dir)).where(F.col("id").isNotNull())
    checked = classify_messages(decoded).select("topic", "partition", "offset", "raw_id", "id", "valid")
    return distinct_positions(checked).select("partition", "offset", "raw_id", "id", "valid")


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message that cannot be stored, with its first failing check."""
    decoded = decode_messages(messages(spark, tables_dir), keep_payload=True)
    rejected = (
        classify_messages(decoded)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "kafka_ts", "reason", "payload")
    )
    return distinct_positions(rejected)


def message_rejects_with_reason(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Write the rejected messages to their own folder (partitioned by reason)
    and return them as read back."""
    target = rejects_dir or work_dir(spark, "message_rejects")
    rejects = message_rejects(spark, tables_dir)
    rejects.write.mode("overwrite").partitionBy("reason").parquet(target)
    # With the schema given, a topic without rejects reads back as no rows.
    return spark.read.schema(rejects.schema).parquet(target).select(
        "partition", "offset", "kafka_ts", "reason", "payload"
    )


def valid_message_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct storable messages: key, the 11 fields and the version position."""
    decoded = classify_messages(decode_messages(messages(spark, tables_dir))).where(F.col("valid"))
    return distinct_positions(
        decoded.select("id", *VALUE_FIELDS, "kafka_ts", "topic", "partition", "offset")
    )


def latest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every valid key.  Copies of a message are equal, so
    the latest is taken without removing them first."""
    order = ["kafka_ts", "partition", "offset"]
    return latest_per_key(valid_versions(messages(spark, tables_dir)), "id", order, VALUE_FIELDS + order)


def latest_user_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every valid key and how many versions it has.

    Versions are counted on ids and positions alone, so that whole profiles are
    shuffled once, after each task has kept the latest of every id."""
    positions = distinct_positions(valid_versions(messages(spark, tables_dir)).select("id", *POSITION))
    counts = positions.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return latest_users(spark, tables_dir).join(counts, "id")


def dedup_landed_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write one row per topic position (copies landed twice removed, bytes
    unchanged) to a table and return it."""
    out = target or work_dir(spark, "distinct_messages")
    distinct_positions(messages(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys outside the 12 declared fields: how many messages
    carry each, and since when.  Only payloads that are one strict JSON object
    count; names compare case-sensitively."""
    text = F.col("value").cast("string")
    strict_object = text.rlike(r"^[ \t\r\n]*\{") & parse_whole_json(text).isNotNull()
    keyed = messages(spark, tables_dir).where(strict_object).select(
        "topic", "partition", "offset", "timestamp", F.array_distinct(F.json_object_keys(text)).alias("_keys")
    )
    per_key = distinct_positions(keyed).select("timestamp", F.explode("_keys").alias("key_name"))
    return (
        per_key.where(~F.col("key_name").isin(FLAT_FIELDS))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
    )


def reject_examples_per_reason(spark: SparkSession, tables_dir: str, per_reason: int = 5) -> DataFrame:
    """The first ``per_reason`` rejects of each reason by (timestamp, partition, offset).

    A rank filter over a window lets Spark keep only the top rows per reason in
    every task before the shuffle, so a reason with most rejects is never
    gathered in one task."""
    w = Window.partitionBy("reason").orderBy("kafka_ts", "partition", "offset")
    ranked = message_rejects(spark, tables_dir).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= per_reason).select(
        "reason", F.col("rank").cast("int").alias("rank"), "partition", "offset", "kafka_ts", "payload"
    )


# ----------------------------------------------------------------- DuckDB statements
# DuckDB statement stating what dedup_landed_messages returns.

DISTINCT_POSITIONS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM topic_messages
"""
