"""The producer run and the whole ingestion pipeline as batch jobs.

Records are classified once and written to a staging table; every output
(messages, rejected records and pages, per-run counts) is derived from that
table, so landed bodies are parsed a single time and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.records import explode_records, flat_fields, parse_pages, record_id, record_reason
from tidewater.plans.pages import RECORD_KEY, to_messages
from tidewater.schemas import FLAT_FIELDS, VALUE_FIELDS
from tidewater.session import configure, materialize, work_dir
from tidewater.sources.tables import read_table
from tidewater.sources.topic import TopicSource, publish
from tidewater.streaming.jobs import consume


def stage_records(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Write every distinct record with its verdict and flat fields; returns it read back."""
    # Verdicts and records both come from one parse of each body.
    parsed = materialize(parse_pages(pages).select("page_id", "run_id", "fetched_at", "page_reason", "results"))
    records = explode_records(parsed, "page_id", "run_id", "fetched_at")
    e = F.col("element")
    staged = records.select(
        "page_id",
        "run_id",
        "fetched_at",
        "position",
        record_reason(e).alias("reason"),
        record_id(F.col("page_id"), F.col("position")).alias("id"),
        *flat_fields(e),
    ).withColumn("id", F.when(F.col("reason").isNull(), F.col("id")))
    for f in VALUE_FIELDS:
        staged = staged.withColumn(f, F.when(F.col("reason").isNull(), F.col(f)))
    staged.dropDuplicates(RECORD_KEY).write.mode("overwrite").parquet(f"{target}/records")
    verdicts = parsed.select("page_id", "run_id", "fetched_at", F.col("page_reason").alias("reason")).dropDuplicates(
        ["page_id"]
    )
    verdicts.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{target}/page_rejects")
    return spark.read.parquet(f"{target}/records")


def publish_pages(
    spark: SparkSession, pages: DataFrame, runs: DataFrame, root: str, topic: TopicSource | None = None
) -> DataFrame:
    """Producer run: stage records, append one keyless JSON message per accepted
    record to the topic, set rejected records aside and write per-run counts.
    Returns the accepted records (page_id, position, id, 11 fields)."""
    configure(spark)
    staged = stage_records(spark, pages, root)
    accepted = staged.where(F.col("reason").isNull())
    target = topic or TopicSource(folder=f"{root}/topic")
    publish(to_messages(accepted).drop("page_id", "position"), target)
    staged.where(F.col("reason").isNotNull()).select("page_id", "position", "reason").write.mode("overwrite").parquet(
        f"{root}/record_rejects"
    )
    counts = staged.groupBy("run_id").agg(
        F.count_if(F.col("reason").isNull()).alias("success"), F.count_if(F.col("reason").isNotNull()).alias("failed")
    )
    (
        runs.select("run_id")
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("success", F.lit(0)).cast("long").alias("success"),
            F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        )
        .withColumn("total", F.col("success") + F.col("failed"))
        .write.mode("overwrite")
        .parquet(f"{root}/run_stats")
    )
    return accepted.select("page_id", "position", *FLAT_FIELDS)


def publish_pages_to_topic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One producer run over all landed pages."""
    root = root or work_dir(spark, "publish")
    return publish_pages(spark, read_table(spark, tables_dir, "api_pages"), read_table(spark, tables_dir, "fetch_runs"), root)


def ingest_pages_end_to_end(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Pages -> validate -> flatten -> publish -> parse -> keyed upsert, ending in the user table."""
    root = root or work_dir(spark, "end_to_end")
    publish_pages(spark, read_table(spark, tables_dir, "api_pages"), read_table(spark, tables_dir, "fetch_runs"), root)
    return consume(spark, TopicSource(folder=f"{root}/topic"), f"{root}/consumer")


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected pages, records and messages per UTC day and reason."""
    from tidewater.plans.messages import message_rejects
    from tidewater.plans.pages import classified_records, page_verdicts

    page_df = read_table(spark, tables_dir, "api_pages")
    pages_out = page_verdicts(page_df).where(F.col("reason").isNotNull()).select(
        F.lit("page").alias("source"), F.to_date("fetched_at").alias("day"), "reason"
    )
    records_out = (
        classified_records(page_df, "fetched_at")
        .where(F.col("reason").isNotNull())
        .select("page_id", "position", "fetched_at", "reason")
        .dropDuplicates(RECORD_KEY)
        .select(F.lit("record").alias("source"), F.to_date("fetched_at").alias("day"), "reason")
    )
    messages_out = message_rejects(spark, tables_dir).select(
        F.lit("message").alias("source"), F.to_date("kafka_ts").alias("day"), "reason"
    )
    return (
        pages_out.unionByName(records_out)
        .unionByName(messages_out)
        .groupBy("source", "day", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
