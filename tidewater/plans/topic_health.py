"""Monitoring jobs over the topic: offsets, lag, lateness, duplicates, traffic,
hot keys and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.email import email_domain
from tidewater.functions.text import strip_ws
from tidewater.operators.messages import classify_messages, decode_messages
from tidewater.operators.offsets import PART, assign_batches, mark_done, match_ranges, offset_gaps, prior_max
from tidewater.operators.ordering import exact_percentile, micros_between
from tidewater.schemas import MAX_MESSAGES_PER_BATCH, POSITION, TRIGGER_SECONDS
from tidewater.session import counts_and_total, materialize
from tidewater.sources.tables import distinct_positions, read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_commits")


def checked_messages(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Distinct messages with position, kafka_ts, raw_id, id, valid, reason and ``cols``."""
    c = classify_messages(decode_messages(_messages(spark, tables_dir)))
    return distinct_positions(c.select(*POSITION, "kafka_ts", "raw_id", "id", "valid", "reason", *cols))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offsets inside each partition (expired or lost messages)."""
    return offset_gaps(_messages(spark, tables_dir).select(*POSITION))


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages done and pending, last committed end, oldest pending time."""
    msgs = distinct_positions(_messages(spark, tables_dir).select(*POSITION, "timestamp"))
    commits = _commits(spark, tables_dir)
    marked = mark_done(msgs, commits)
    per_part = marked.groupBy(*PART).agg(
        F.count_if(F.col("done")).alias("done"),
        F.count_if(~F.col("done")).alias("pending"),
        F.min(F.when(~F.col("done"), F.col("timestamp"))).alias("oldest_pending_ts"),
    )
    ends = (
        commits.where(F.col("committed_at").isNotNull())
        .groupBy(*PART)
        .agg(F.max("end_offset").alias("last_committed_end"))
    )
    return per_part.join(ends, PART, "left").select(
        *PART, "done", "pending", "last_committed_end", "oldest_pending_ts"
    )


def commit_latency_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour, how long messages waited until their micro-batch committed:
    how many committed at all and within the trigger interval, and the mean, 95th
    percentile and longest wait in seconds."""
    messages = _messages(spark, tables_dir).select(*POSITION, "timestamp")
    committed = _commits(spark, tables_dir).where(F.col("committed_at").isNotNull())
    commits = match_ranges(messages.drop("timestamp"), committed, ["committed_at"]).groupBy(*POSITION).agg(F.min("committed_at").alias("committed_at"))
    waits = materialize(
        distinct_positions(messages)
        .join(commits, POSITION, "left")
        .select(F.date_trunc("hour", "timestamp").alias("hour_start"), micros_between("timestamp", "committed_at").alias("_wait"))
    )
    seconds = lambda c: c / F.lit(1_000_000.0)
    hours = waits.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_wait").alias("committed"),
        F.count_if(F.col("_wait") <= TRIGGER_SECONDS * 1_000_000).alias("within_trigger"),
        seconds(F.avg("_wait")).alias("avg_seconds"),
        seconds(F.max("_wait")).alias("max_seconds"),
    )
    return hours.join(exact_percentile(waits, "hour_start", "_wait", 95, "_p95"), "hour_start", "left").select(
        "hour_start", "messages", "committed", "within_trigger", "avg_seconds", seconds(F.col("_p95")).alias("p95_seconds"), "max_seconds"
    )


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose timestamp is earlier than that of a smaller offset in the same partition."""
    msgs = distinct_positions(_messages(spark, tables_dir).select(*POSITION, "timestamp"))
    with_prior = prior_max(msgs, "timestamp", "_prior")
    late = with_prior.where(F.col("timestamp") < F.col("_prior"))
    lateness = (F.unix_micros("_prior") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select(*POSITION, "timestamp", lateness.alias("lateness_s"))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical non-empty payloads delivered at two or more positions."""
    msgs = _messages(spark, tables_dir).where(F.col("value").isNotNull() & (F.length("value") > 0))
    keyed = distinct_positions(
        msgs.select(*POSITION, "timestamp", F.md5("value").alias("payload_md5"))
    )
    return (
        keyed.groupBy("payload_md5")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "payload_md5",
            "copies",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "first_ts",
            "last_ts",
        )
    )


def messages_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, valid messages and distinct valid ids per UTC minute."""
    m = checked_messages(spark, tables_dir).withColumn(
        "window_start", F.date_trunc("minute", "kafka_ts")
    )
    return m.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How messages and payload bytes spread over partitions."""
    msgs = distinct_positions(
        _messages(spark, tables_dir).select(*POSITION, F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"))
    )
    per = msgs.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_bytes").cast("long").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    per, total = counts_and_total(per, "messages")
    return per.select(
        *PART,
        "messages",
        "bytes",
        (F.col("messages") / F.lit(total)).alias("share"),
        "min_offset",
        "max_offset",
    )


def versions_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages of every id, with the first and last time."""
    valid = checked_messages(spark, tables_dir).where(F.col("valid"))
    return valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    )


def hot_id_versions_topk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most valid versions, and their share of all valid messages."""
    per_id, total = counts_and_total(versions_per_id(spark, tables_dir), "versions")
    top = per_id.orderBy(F.desc("versions"), F.asc("id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("versions"), F.asc("id")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "id",
        "versions",
        (F.col("versions") / F.lit(total)).alias("share"),
        "first_ts",
        "last_ts",
    )


def id_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid keys that arrive under two or more raw spellings."""
    valid = checked_messages(spark, tables_dir).where(F.col("valid"))
    return (
        valid.groupBy("id")
        .agg(F.count_distinct("raw_id").alias("spellings"), F.count(F.lit(1)).alias("messages"))
        .where(F.col("spellings") >= 2)
    )


def approx_distinct_ids_per_day(spark: SparkSession, tables_dir: str, log2_buckets: int = 16) -> DataFrame:
    """Estimated distinct valid ids per UTC day, by a HyperLogLog sketch (65,536
    buckets give a relative standard deviation below 0.5 %)."""
    valid = (
        classify_messages(decode_messages(_messages(spark, tables_dir)))
        .where(F.col("valid"))
        .select(F.to_date("kafka_ts").alias("day"), "id")
    )
    # Copies of a message carry the same id, so distinct counting needs no dedup.
    sketch = F.hll_sketch_agg("id", log2_buckets)
    return valid.groupBy("day").agg(F.hll_sketch_estimate(sketch).alias("distinct_ids_est"))


def payload_size_quantiles(
    spark: SparkSession, tables_dir: str, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate payload size quantiles per partition (sizes that occur)."""
    sizes = distinct_positions(
        _messages(spark, tables_dir)
        .where(F.col("value").isNotNull())
        .select(*POSITION, F.octet_length("value").alias("_size"))
    )
    per = sizes.groupBy(*PART).agg(F.percentile_approx("_size", list(qs), accuracy).alias("_q"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per.select(*PART, F.arrays_zip(qarr.alias("q"), F.col("_q").alias("b")).alias("_z")).select(
        *PART, F.inline("_z")
    ).select(*PART, "q", F.col("b").cast("long").alias("bytes_at_q"))


def top_email_domains_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Email domains carrying at least ``share`` of valid messages with a domain.

    Counting per domain combines map-side, so the shuffle carries one row per
    domain and task; the counts are exact, which the estimate allows."""
    valid = checked_messages(spark, tables_dir, "email").where(F.col("valid"))
    doms = valid.select(email_domain(F.col("email")).alias("domain")).where(F.col("domain").isNotNull())
    counts, total = counts_and_total(doms.groupBy("domain").agg(F.count(F.lit(1)).alias("messages_est")), "messages_est")
    return counts.where(F.col("messages_est") >= F.lit(share * total)).select("domain", "messages_est")


def rate_limited_batches(spark: SparkSession, tables_dir: str, cap: int = MAX_MESSAGES_PER_BATCH) -> DataFrame:
    """The topic backlog cut into micro-batches of at most ``cap`` messages."""
    positions = distinct_positions(_messages(spark, tables_dir).select(*POSITION))
    return assign_batches(positions, cap)


def batch_ledger_from_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded micro-batch: messages in its ranges, storable, set aside,
    and whether (and when) it committed."""
    # Rows of one (batch, topic, partition) are copies of one range.
    commits = _commits(spark, tables_dir).dropDuplicates(["batch_id", *PART])
    checked = checked_messages(spark, tables_dir).select(*POSITION, "valid")
    matched = match_ranges(checked, commits.select(*PART, "start_offset", "end_offset", "batch_id"), ["batch_id"])
    counts = matched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("valid")).alias("accepted")
    )
    status = commits.groupBy("batch_id").agg(
        F.count_if(F.col("committed_at").isNull()).alias("_open"),
        F.max("committed_at").alias("_last"),
    )
    return status.join(counts, "batch_id", "left").select(
        "batch_id",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        (F.coalesce("messages", F.lit(0)) - F.coalesce("accepted", F.lit(0))).cast("long").alias("rejected"),
        (F.col("_open") == 0).alias("committed"),
        F.when(F.col("_open") == 0, F.col("_last")).alias("committed_at"),
    )


# ----------------------------------------------------------------- DuckDB statements
# DuckDB statements over the landed tables that state what the jobs above
# return; the test suite compares the jobs with them.

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

PARTITION_LAG_SQL = """
WITH m AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM topic_messages GROUP BY ALL),
c AS (SELECT * FROM stream_commits WHERE committed_at IS NOT NULL),
f AS (SELECT m.*, EXISTS (SELECT 1 FROM c WHERE c.topic = m.topic AND c."partition" = m."partition"
                           AND m."offset" >= c.start_offset AND m."offset" < c.end_offset) AS done FROM m),
e AS (SELECT topic, "partition", max(end_offset) AS last_committed_end FROM c GROUP BY ALL)
SELECT f.topic, f."partition", count(*) FILTER (WHERE done) AS done, count(*) FILTER (WHERE NOT done) AS pending,
       any_value(e.last_committed_end) AS last_committed_end, min(ts) FILTER (WHERE NOT done) AS oldest_pending_ts
FROM f LEFT JOIN e ON e.topic = f.topic AND e."partition" = f."partition"
GROUP BY f.topic, f."partition"
"""

LATE_MESSAGES_SQL = """
WITH d AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM topic_messages GROUP BY ALL),
w AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT topic, "partition", "offset", ts AS "timestamp", (epoch_us(prior) - epoch_us(ts)) / 1e6 AS lateness_s
FROM w WHERE ts < prior
"""

REPEATED_PAYLOADS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
           WHERE value IS NOT NULL AND octet_length(value) > 0),
r AS (SELECT md5(value) AS payload_md5, "partition", "offset", "timestamp",
             row_number() OVER (PARTITION BY md5(value) ORDER BY "timestamp", "partition", "offset") AS rn FROM d)
SELECT payload_md5, count(*) AS copies,
       any_value("partition") FILTER (WHERE rn = 1) AS first_partition,
       any_value("offset") FILTER (WHERE rn = 1) AS first_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY payload_md5 HAVING count(*) >= 2
"""

PARTITION_SPREAD_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT topic, "partition", count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes,
       count(*) / sum(count(*)) OVER () AS share, min("offset") AS min_offset, max("offset") AS max_offset
FROM d GROUP BY topic, "partition"
"""


def bad_id_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose id is present but not a storable UUID, by the form it
    takes, to tell producers what to fix: empty, padded (a UUID once trimmed),
    no dashes (32 hexadecimal digits), or other."""
    c = checked_messages(spark, tables_dir).where(F.col("reason") == "bad_id")
    raw = F.col("raw_id")
    trimmed = strip_ws(raw)
    hex36 = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
    form = (
        F.when(raw == "", F.lit("empty"))
        .when((trimmed != raw) & trimmed.rlike(hex36) & (F.length(trimmed) == 36), F.lit("padded"))
        .when(raw.rlike(r"^[0-9a-fA-F]{32}$"), F.lit("no_dashes"))
        .otherwise(F.lit("other"))
    )
    return c.groupBy(form.alias("form")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    )


def commit_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed micro-batch: messages its ranges hold and the seconds since
    the previous batch committed, for watching consumer throughput."""
    ledger = batch_ledger_from_commits(spark, tables_dir).where(F.col("committed"))
    # One row per committed batch: a window over batches, not over messages.
    w = Window.orderBy("committed_at", "batch_id")
    gap = F.unix_micros("committed_at") - F.unix_micros(F.lag("committed_at").over(w))
    return ledger.select(
        "batch_id",
        "messages",
        "committed_at",
        (gap / F.lit(1_000_000.0)).alias("seconds_since_previous"),
        (F.col("messages") / (gap / F.lit(1_000_000.0))).alias("messages_per_second"),
    )

COMMIT_LATENCY_SQL = """
WITH m AS (
  SELECT m.topic, m."partition", m."offset", m."timestamp" AS ts, min(c.committed_at) AS committed_at
  FROM topic_messages m LEFT JOIN stream_commits c ON c.topic = m.topic AND c."partition" = m."partition"
    AND m."offset" >= c.start_offset AND m."offset" < c.end_offset
  GROUP BY ALL),
w AS (SELECT date_trunc('hour', ts) AS hour_start, epoch_us(committed_at) - epoch_us(ts) AS wait FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start, wait IS NULL ORDER BY wait) AS rn,
             count(wait) OVER (PARTITION BY hour_start) AS n FROM w)
SELECT hour_start, count(*) AS messages, count(wait) AS committed, count(*) FILTER (WHERE wait <= 10000000) AS within_trigger,
       avg(wait) / 1e6 AS avg_seconds, min(wait) FILTER (WHERE 100 * rn >= 95 * n) / 1e6 AS p95_seconds, max(wait) / 1e6 AS max_seconds
FROM r GROUP BY hour_start
"""
