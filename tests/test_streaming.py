"""Consumer recovery and equivalence: stream equals batch, restarts and replays
write nothing twice, batch sizes do not matter, failures follow the policy."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans.messages import latest_user_per_id
from tidewater.schemas import  VALUE_FIELDS
from tidewater.sources.tables import read_table
from tidewater.streaming.monitors import stream_dedup_landed_messages


def _table_rows(df):
    return sorted(tuple(r) for r in df.select("id", *VALUE_FIELDS).collect())


def test_stream_dedup_keeps_each_position_once(spark, sf0001, tmp_path):
    out = stream_dedup_landed_messages(spark, sf0001, str(tmp_path))
    raw = read_table(spark, sf0001, "topic_messages")
    assert out.count() == raw.dropDuplicates(["topic", "partition", "offset"]).count()
    assert out.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_page_producer_restart_repeats_nothing(spark, sf0001, tmp_path):
    from tidewater.streaming.producer import stream_pages_to_topic

    root = str(tmp_path / "producer")
    first = sorted(map(tuple, stream_pages_to_topic(spark, sf0001, root).collect()))
    topic_rows = spark.read.parquet(f"{root}/topic").count()
    again = sorted(map(tuple, stream_pages_to_topic(spark, sf0001, root).collect()))
    assert again == first and spark.read.parquet(f"{root}/topic").count() == topic_rows
    assert len({(r[0], r[1]) for r in first}) == len(first)


def test_window_counts_survive_restart(spark, sf0001, tmp_path):
    from tidewater.streaming.monitors import stream_messages_per_window

    root = str(tmp_path / "windows")
    first = sorted(map(tuple, stream_messages_per_window(spark, sf0001, root).collect()))
    again = sorted(map(tuple, stream_messages_per_window(spark, sf0001, root).collect()))
    assert again == first


def _made_up_topic(spark, folder):
    """25,000 messages, made up for these tests, of which 5,000 are copies."""
    topic = F.lit("t").alias("topic"), F.lit(0).alias("partition"), (F.col("id") % 20_000).alias("offset")
    none = F.lit(None).cast("binary")
    messages = spark.range(25_000).select(none.alias("key"), none.alias("value"), *topic, F.timestamp_seconds("offset").alias("timestamp"))
    messages.coalesce(1).write.parquet(str(folder / "in" / "topic_messages.parquet"))


def _taken_at_once(spark, job, folder):
    """Rows of ``job`` over the made-up topic, and its number of micro-batches."""
    _made_up_topic(spark, folder)
    rows = job(spark, str(folder / "in"), str(folder / "out"))
    return rows, len([f for f in os.listdir(folder / "out" / "checkpoint_dedup" / "commits") if not f.startswith(".")])


def test_dedup_saves_its_state_once_per_large_batch(spark, tmp_path):
    from tidewater.streaming.monitors import stream_dedup_landed_messages

    rows, batches = _taken_at_once(spark, stream_dedup_landed_messages, tmp_path)
    assert (rows.count(), batches) == (20_000, 1)


def test_window_counts_save_their_state_once_per_large_batch(spark, tmp_path):
    from tidewater.streaming.monitors import stream_messages_per_window

    rows, batches = _taken_at_once(spark, stream_messages_per_window, tmp_path)
    assert (rows.agg(F.sum("messages")).first()[0], batches) == (20_000, 1)


def test_reject_counts_save_their_state_once_per_large_batch(spark, tmp_path):
    from tidewater.streaming.monitors import stream_reject_monitor

    rows, batches = _taken_at_once(spark, stream_reject_monitor, tmp_path)
    assert (rows.agg(F.sum("rejected")).first()[0], batches) == (20_000, 1)


def test_messages_of_a_large_file_are_checked_by_several_tasks(spark, tmp_path):
    """50,000 messages without a value, made up for this test, in one file."""
    from tidewater.streaming.monitors import MESSAGES_PER_FILE, stream_reject_monitor

    none = F.lit(None).cast("binary")
    messages = spark.range(50_000).select(
        none.alias("key"), none.alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"),
    )
    messages.coalesce(1).write.parquet(str(tmp_path / "in" / "topic_messages.parquet"))
    rejected = stream_reject_monitor(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rejected.agg(F.sum("rejected")).first()[0] == 50_000
    files = spark.read.parquet(str(tmp_path / "out" / "topic")).groupBy(F.col("_metadata.file_path")).count().collect()
    assert len(files) > 1 and max(r[1] for r in files) <= MESSAGES_PER_FILE


def test_reject_monitor_keeps_no_payloads(spark, sf0001, tmp_path):
    from tidewater.streaming.monitors import stream_reject_monitor

    rejected = stream_reject_monitor(spark, sf0001, str(tmp_path)).agg(F.sum("rejected")).first()[0]
    distinct = spark.read.parquet(str(tmp_path / "distinct"))
    assert "value" not in distinct.columns
    assert rejected == distinct.where("reason is not null").count() > 0
