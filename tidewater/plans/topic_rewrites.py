"""Jobs that write messages anew: keyed by user, and recovered from the rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ids import is_uuid, uuid_key
from tidewater.functions.payload import payload_text
from tidewater.operators.messages import classify_messages, decode_messages
from tidewater.operators.offsets import match_ranges
from tidewater.operators.ordering import number_in_order
from tidewater.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, POSITION, VALUE_FIELDS, VERSION_ORDER
from tidewater.session import materialize, work_dir
from tidewater.sources.partitioned_table import merge_into_partitions
from tidewater.sources.tables import distinct_positions, read_table

# Messages are kept for seven days.
RETENTION_HOURS = 168
UNHYPHENATED = r"\A([0-9a-fA-F]{8})([0-9a-fA-F]{4})([0-9a-fA-F]{4})([0-9a-fA-F]{4})([0-9a-fA-F]{12})\z"


def rekey_messages(messages: DataFrame, partitions: int) -> DataFrame:
    """Valid messages with their user id as key, dealt to ``partitions`` by key.

    Offsets ascend with message order, so all versions of a user lie in one
    partition in order.  They are numbered by ranges of time, not by one task
    per partition, so a very hot user does not hold up the job."""
    checked = classify_messages(decode_messages(messages, also=("value",))).where("valid")
    keyed = distinct_positions(checked.select(*POSITION, "kafka_ts", "id", "value")).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("id").cast("binary").alias("key"),
        "value",
        F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("kafka_ts").alias("timestamp"),
    )
    numbered = number_in_order(keyed, "partition", ["timestamp", "source_partition", "source_offset"], "offset")
    return numbered.select("source_partition", "source_offset", "key", "value", "partition", "offset", "timestamp")


def rekey_topic_by_user_id(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the topic anew with the user id as message key, with as many
    partitions as it has; the old topic stays as it is."""
    messages = read_table(spark, tables_dir, "topic_messages")
    out = target or work_dir(spark, "topic_by_user")
    partitions = messages.select("topic", "partition").distinct().count()
    rekeyed = rekey_messages(messages, max(partitions, 1))
    rekeyed.write.mode("overwrite").parquet(out)
    return spark.read.schema(rekeyed.schema).parquet(out)


def repaired_id(raw: Column) -> Column:
    """The key a wrongly written id stands for: without surrounding spaces, tabs
    and line ends, with its hyphens, in lower case; NULL if it is still no UUID."""
    return uuid_key(F.regexp_replace(F.btrim(raw, F.lit(" \t\r\n")), UNHYPHENATED, "$1-$2-$3-$4-$5"))


def recover_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages whose id is only written wrongly, or stands under the key ``ID``, and all others that cannot be stored.

    Recovered ones have their repaired ``id`` and ``newest``: whether no other
    message of that user is later."""
    checked = classify_messages(decode_messages(messages, keep_payload=True))
    other_key = F.from_json("payload", "ID string").getField("ID")
    rejects = distinct_positions(checked.where("reason is not null")).withColumn(
        "id", F.when(F.col("reason").isin("null_id", "bad_id"), repaired_id(F.coalesce("raw_id", other_key)))
    )
    rejects = materialize(rejects)
    recovered = rejects.where(is_uuid(F.col("id")))
    users = recovered.select("id").distinct()
    valid = checked.where("valid").select("id", *VERSION_ORDER).join(users, "id", "left_semi")
    latest = valid.unionByName(recovered.select("id", *VERSION_ORDER)).groupBy("id").agg(F.max(F.struct(*VERSION_ORDER)).alias("_latest"))
    newest = (F.struct(*VERSION_ORDER) == F.col("_latest")).alias("newest")
    found = recovered.join(latest, "id").select("topic", "partition", "offset", "kafka_ts", "id", *VALUE_FIELDS, newest)
    return found, rejects.where("id is null").select(*POSITION, "kafka_ts", "reason", "payload")


def recover_rejected_messages(spark: SparkSession, tables_dir: str, table: str | None = None, rejects: str | None = None) -> DataFrame:
    """Recover what can be recovered of the rejected messages: the newest ones go
    into the partitioned user table at ``table``, messages beyond repair are set
    aside with their reason."""
    table = table or work_dir(spark, "recovered_users")
    found, beyond_repair = recover_messages(read_table(spark, tables_dir, "topic_messages"))
    found = materialize(found)
    merge_into_partitions(spark, table, found.where("newest"))
    beyond_repair.write.mode("overwrite").partitionBy("reason").parquet(rejects or table + "_rejects")
    return found.drop("topic")


def apply_topic_retention(
    spark: SparkSession, tables_dir: str, now: str | None = None, target: str | None = None
) -> DataFrame:
    """Write the topic without messages older than the retention at time ``now``
    (by default that of the latest message), but keep those that no committed
    batch holds, so that a consumer that stood still loses nothing."""
    messages = read_table(spark, tables_dir, "topic_messages").select(*MESSAGE_COLUMNS)
    commits = read_table(spark, tables_dir, "stream_commits").where(F.col("committed_at").isNotNull())
    latest = F.max("timestamp") if now is None else F.max(F.lit(now).cast("timestamp"))
    end = messages.agg(F.unix_micros(latest)).first()[0] or 0
    old = messages.where(F.unix_micros("timestamp") < end - RETENTION_HOURS * 3_600_000_000).select(*POSITION).distinct()
    gone = match_ranges(old, commits, []).select(*POSITION)
    out = target or work_dir(spark, "retained_topic")
    distinct_positions(messages.join(gone, POSITION, "left_anti")).select(*MESSAGE_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


# DuckDB statement over the landed tables that states what the job above returns by default.
RETAINED_MESSAGES_SQL = """
WITH latest AS (SELECT max("timestamp") AS now FROM topic_messages)
SELECT DISTINCT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM topic_messages m, latest
WHERE m."timestamp" >= now - INTERVAL 168 HOURS OR NOT EXISTS (
  SELECT 1 FROM stream_commits c WHERE c.committed_at IS NOT NULL AND c.topic = m.topic AND c."partition" = m."partition"
    AND m."offset" >= c.start_offset AND m."offset" < c.end_offset)
"""
