"""The producer as a stream: newly landed API pages are parsed, validated,
flattened and published as they arrive.

Pages landed twice are dropped by the stream's own state, one small key per page
on disk.  Each micro-batch then writes, under ``batch_id=N`` so that a replay
replaces them: the published records, the topic messages, rejected records and
pages, and per-run counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.records import classify_records, explode_records, flatten_records, parse_pages
from tidewater.plans.pages import to_messages
from tidewater.schemas import FLAT_FIELDS, PAGE_SCHEMA
from tidewater.session import configure, work_dir
from tidewater.sources.tables import path_exists

RECORD_SCHEMA = "page_id long, position int, " + ", ".join(f"{f} string" for f in FLAT_FIELDS)


def page_batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_pages(batch).persist()
        try:
            if parsed.isEmpty():
                return
            part = f"batch_id={batch_id}"
            records = classify_records(explode_records(parsed, "page_id", "run_id", "fetched_at")).persist()
            try:
                flat = flatten_records(records, "run_id", "fetched_at")
                flat.drop("fetched_at", "run_id").write.mode("overwrite").parquet(f"{root}/published/{part}")
                to_messages(spark.read.parquet(f"{root}/published/{part}").join(
                    records.select("page_id", "position", "fetched_at"), ["page_id", "position"]
                )).drop("page_id", "position").write.mode("overwrite").parquet(f"{root}/topic/{part}")
                records.where(F.col("reason").isNotNull()).select("page_id", "position", "reason").write.mode(
                    "overwrite"
                ).parquet(f"{root}/record_rejects/{part}")
                records.groupBy("run_id").agg(
                    F.count_if(F.col("reason").isNull()).alias("success"),
                    F.count_if(F.col("reason").isNotNull()).alias("failed"),
                    F.count(F.lit(1)).alias("total"),
                ).write.mode("overwrite").parquet(f"{root}/run_counts/{part}")
            finally:
                records.unpersist()
            parsed.where(F.col("page_reason").isNotNull()).select(
                "page_id", "run_id", "fetched_at", F.col("page_reason").alias("reason")
            ).write.mode("overwrite").parquet(f"{root}/page_rejects/{part}")
        finally:
            parsed.unpersist()

    return write


def landed_pages_stream(spark: SparkSession, tables_dir: str, name: str = "api_pages") -> DataFrame:
    """Landed page files under ``tables_dir`` as a stream (a file or a folder)."""
    return (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("basePath", tables_dir)
        .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
    )


def run_page_producer(spark: SparkSession, pages: DataFrame, root: str, trigger=None):
    configure(spark)
    return (
        pages.dropDuplicates(["page_id"])
        .writeStream.foreachBatch(page_batch_writer(root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_pages_to_topic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish valid records of newly landed pages as a checkpointed stream;
    returns the published records."""
    root = root or work_dir(spark, "page_producer")
    run_page_producer(spark, landed_pages_stream(spark, tables_dir), root).awaitTermination()
    if not path_exists(spark, f"{root}/published"):  # no page has landed yet
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/published").drop("batch_id")
