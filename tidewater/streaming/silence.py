"""Alerts on topic partitions that stop receiving messages.

Messages of one partition that follow each other closely form a session, which
Spark keeps as one row of state however many messages it has.  Silences are
what lies between sessions and after the last one.  There is no watermark: a
message that comes late, however late, joins or splits its sessions again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.offsets import PART
from tidewater.operators.ordering import micros_between
from tidewater.session import configure, few_state_partitions, table_path, work_dir
from tidewater.sources.tables import path_exists, read_table
from tidewater.sources.topic import MESSAGES_AT_ONCE, TopicSource, bounded_topic, land_new_messages

SILENCE = dt.timedelta(minutes=10)
ALERT = "topic string, partition int, silent_since timestamp, resumed_at timestamp, silent_seconds double"
# Sessions are merged in every task first, so a partition with most of the messages is not one task's work.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def silences(sessions: DataFrame, limit: dt.timedelta = SILENCE) -> DataFrame:
    """Silences of more than ``limit`` between and after the ``sessions`` (topic, partition, first, last)."""
    resumed = F.lead("first").over(Window.partitionBy(*PART).orderBy("first"))
    latest = sessions.agg(F.max("last").alias("latest"))
    found = sessions.select(*PART, F.col("last").alias("silent_since"), resumed.alias("resumed_at")).join(F.broadcast(latest))
    found = found.withColumn("_until", F.coalesce("resumed_at", "latest"))
    lasted = micros_between("silent_since", "_until")
    return found.where(lasted > limit // dt.timedelta(microseconds=1)).select(
        *PART, "silent_since", "resumed_at", (lasted / F.lit(1_000_000.0)).alias("silent_seconds")
    )


def watch_partitions(spark: SparkSession, topic: TopicSource, root: str, limit: dt.timedelta = SILENCE, trigger: dict | None = None):
    """Start a stream that keeps the silences of ``topic`` under ``root``.

    ``silences`` holds all of them as known after the last micro-batch, and
    ``alerts/batch_id=N`` those that micro-batch N was the first to find, so each
    is reported once, also after a restart or a replay."""

    def write(sessions: DataFrame, batch_id: int) -> None:
        found = silences(sessions, limit).persist()
        try:
            known = found.select(*PART, "silent_since").limit(0)
            if path_exists(spark, f"{root}/alerts"):
                alerts = spark.read.schema(f"{ALERT}, batch_id long").parquet(f"{root}/alerts")
                known = alerts.where(F.col("batch_id") < batch_id).select(*PART, "silent_since")
            new = found.join(known, [*PART, "silent_since"], "left_anti")
            new.select(*found.columns).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")
            found.write.mode("overwrite").parquet(f"{root}/silences")
        finally:
            found.unpersist()

    # Messages exactly the gap apart are one session, as they are no silence yet.
    gap = f"{limit // dt.timedelta(microseconds=1)} microseconds"
    sessions = (
        topic.read_stream(spark)
        .groupBy(*PART, F.session_window("timestamp", gap))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .select(*PART, "first", "last")
    )
    with few_state_partitions(spark, **{MERGE_EARLY: "true"}):
        return (
            sessions.writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def stream_silent_partitions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read the topic as a stream and return every stretch of more than ten
    minutes in which a partition received nothing."""
    configure(spark)
    root = root or work_dir(spark, "silent_partitions")
    topic = bounded_topic(spark, table_path(tables_dir, "topic_messages"), MESSAGES_AT_ONCE)
    if not topic:
        topic = TopicSource(folder=f"{root}/topic", rows_per_file=MESSAGES_AT_ONCE // 10, max_messages_per_batch=MESSAGES_AT_ONCE)
        land_new_messages(read_table(spark, tables_dir, "topic_messages"), topic)
    if path_exists(spark, topic.folder):
        watch_partitions(spark, topic, root).awaitTermination()
    if not path_exists(spark, f"{root}/silences"):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(f"{root}/silences")
