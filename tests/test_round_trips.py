"""Exact round trips and batch/stream agreement on the smallest landed tables."""

from collections import Counter

from pyspark.sql import functions as F

from tidewater.functions.payload import parse_payload
from tidewater.plans import pages, pipeline, store
from tidewater.schemas import FLAT_FIELDS, VALUE_FIELDS
from tidewater.streaming.producer import stream_pages_to_topic


def test_encoded_messages_parse_back(spark, sf0001, tmp_path):
    enc = pages.encode_user_messages(spark, sf0001, str(tmp_path / "enc"))
    flat = pages.flatten_user_records(spark, sf0001)
    parsed = enc.select("page_id", "position", parse_payload(F.col("value").cast("string")).alias("p")).select(
        "page_id", "position", *[F.col(f"p.{f}").alias(f) for f in FLAT_FIELDS]
    )
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, flat.collect()))
    assert enc.where(F.col("key").isNotNull()).count() == 0
    assert enc.select("partition", "offset").distinct().count() == enc.count()


def test_end_to_end_equals_flattening(spark, sf0001, tmp_path):
    table = pipeline.ingest_pages_end_to_end(spark, sf0001, str(tmp_path / "e2e"))
    flat = pages.flatten_user_records(spark, sf0001)
    assert Counter(tuple(r) for r in table.select(*VALUE_FIELDS).collect()) == Counter(
        tuple(r) for r in flat.select(*VALUE_FIELDS).collect()
    )
    assert table.select("id").distinct().count() == table.count()


def test_page_stream_equals_batch_producer(spark, sf0001, tmp_path):
    streamed = stream_pages_to_topic(spark, sf0001, str(tmp_path / "s"))
    batch = pipeline.publish_pages_to_topic(spark, sf0001, str(tmp_path / "b"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_export_rerun_replaces(spark, sf0001, tmp_path):
    target = str(tmp_path / "export")
    first = store.export_store_partitioned(spark, sf0001, target).count()
    again = store.export_store_partitioned(spark, sf0001, target)
    assert again.count() == first == spark.read.parquet(f"{sf0001}/user_store.parquet").count()
    assert again.where(F.col("ingest_date") != F.to_date("ingested_at")).count() == 0


def test_export_has_a_folder_per_day(spark, sf0001, tmp_path):
    import os

    target = str(tmp_path / "by_day")
    out = store.export_store_partitioned(spark, sf0001, target)
    days = {d for d in os.listdir(target) if d.startswith("ingest_date=")}
    assert len(days) == out.select("ingest_date").distinct().count()
