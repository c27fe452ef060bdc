"""Streaming dedup of landed messages and windowed monitors over the topic.

Dedup keeps one bit of state per offset, without a watermark, so copies are removed
however far apart they arrive.  The state is restored after a restart; no batch reads
what was written before.  Micro-batches are large, as each one saves the state anew.

The windowed monitors check each message before the dedup, which then carries no
payloads.  They read its output as a stream and keep one aggregation state row per
window (no watermark: no message is ever dropped for lateness); each trigger rewrites
the small result table in full.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.operators.messages import classify_messages, decode_messages
from tidewater.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, POSITION
from tidewater.session import configure, few_state_partitions, table_path, work_dir
from tidewater.sources.tables import read_table
from tidewater.sources.topic import MESSAGES_AT_ONCE, TopicSource, bounded_topic, land_messages

WINDOW = "10 minutes"
BLOCK_OFFSETS = 1 << 13
# Most messages in a file that is streamed in place.  A single task may have to check
# all messages of a file, so those of large files are landed anew, in smaller ones.
MESSAGES_PER_FILE = MESSAGES_AT_ONCE // 25
CHECKED_SCHEMA = "topic string, partition int, offset long, kafka_ts timestamp, reason string"


def first_of_each_position(stream: DataFrame) -> DataFrame:
    """The rows of ``stream`` without those whose position came before.

    The state has one bit per offset, in blocks of ``BLOCK_OFFSETS``."""
    columns = stream.columns
    # Times pass as numbers, as pandas has no dates beyond the year 2262.
    times = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    plain = stream.withColumns({c: F.unix_micros(c) for c in times})
    blocks = plain.select(
        *columns,
        F.floor(F.col("offset") / BLOCK_OFFSETS).alias("_block"),
        F.coalesce(F.pmod("offset", F.lit(BLOCK_OFFSETS)), F.lit(0)).cast("int").alias("_place"),
    )

    def keep_new(_, frames, state):
        seen = np.zeros(BLOCK_OFFSETS, dtype=bool)
        if state.exists:
            seen = np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8)).astype(bool)
        for frame in frames:
            new = frame[~seen[frame["_place"]]].drop_duplicates("_place")
            seen[new["_place"]] = True
            if len(new):
                yield new[columns]
        state.update((np.packbits(seen).tobytes(),))

    first = blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(
        keep_new, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return first.withColumns({c: F.timestamp_micros(c) for c in times})


def run_dedup_stream(spark: SparkSession, source: TopicSource, target: str, checkpoint: str, trigger=None, prepare=None):
    """Start a stream that appends each message position of ``source`` to ``target``
    once, as the row that ``prepare`` makes of the message."""
    configure(spark)
    messages = source.read_stream(spark).select(*MESSAGE_COLUMNS)
    with few_state_partitions(spark):
        return (
            first_of_each_position(prepare(messages) if prepare else messages)
            .writeStream.format("parquet")
            .option("path", target)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def checked_messages(messages: DataFrame) -> DataFrame:
    """What the monitors need of each message: position, broker time, and why it cannot be stored, if so."""
    return classify_messages(decode_messages(messages)).select(*POSITION, "kafka_ts", "reason")


def window_counts(stream: DataFrame, window: str = WINDOW) -> DataFrame:
    """Messages and valid messages per aligned window of broker time."""
    return stream.groupBy(F.window("kafka_ts", window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("valid")
    )


def reject_window_counts(stream: DataFrame, window: str = WINDOW) -> DataFrame:
    """Rejected messages per aligned window and reason."""
    rejects = stream.where(F.col("reason").isNotNull())
    return rejects.groupBy(F.window("kafka_ts", window).start.alias("window_start"), "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )


def run_window_stream(spark: SparkSession, source_folder: str, agg, target: str, checkpoint: str, trigger=None):
    """Stream ``agg`` over a folder of distinct checked messages, rewriting ``target``
    with the complete result after each trigger."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    stream = spark.readStream.schema(CHECKED_SCHEMA).parquet(source_folder)
    with few_state_partitions(spark):
        return (
            agg(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def _dedup_topic(spark: SparkSession, tables_dir: str, root: str, prepare=None) -> str:
    configure(spark)
    topic = bounded_topic(spark, table_path(tables_dir, "topic_messages"), MESSAGES_PER_FILE)
    if topic:
        topic = replace(topic, max_messages_per_batch=MESSAGES_AT_ONCE)
    else:
        topic = TopicSource(folder=f"{root}/topic", rows_per_file=MESSAGES_PER_FILE, max_messages_per_batch=MESSAGES_AT_ONCE)
        land_messages(read_table(spark, tables_dir, "topic_messages"), topic.folder, topic.rows_per_file)
    out = f"{root}/distinct"
    run_dedup_stream(spark, topic, out, f"{root}/checkpoint_dedup", prepare=prepare).awaitTermination()
    return out


def stream_dedup_landed_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read the topic as a stream and append each message position once."""
    root = root or work_dir(spark, "stream_dedup")
    out = _dedup_topic(spark, tables_dir, root)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out).select(*MESSAGE_COLUMNS)


def stream_messages_per_window(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming count of messages and valid messages per 10-minute window."""
    root = root or work_dir(spark, "stream_windows")
    distinct = _dedup_topic(spark, tables_dir, root, checked_messages)
    run_window_stream(spark, distinct, window_counts, f"{root}/result", f"{root}/checkpoint_windows").awaitTermination()
    return spark.read.parquet(f"{root}/result")


def stream_reject_monitor(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming count of rejected messages per reason and 10-minute window."""
    root = root or work_dir(spark, "stream_rejects")
    distinct = _dedup_topic(spark, tables_dir, root, checked_messages)
    run_window_stream(
        spark, distinct, reject_window_counts, f"{root}/result", f"{root}/checkpoint_rejects"
    ).awaitTermination()
    return spark.read.parquet(f"{root}/result")
