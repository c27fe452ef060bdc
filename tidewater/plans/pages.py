"""Producer jobs over landed API pages: explode, reject, flatten, id, encode,
publish, and the per-run and per-day counts.

Landed bodies are parsed and flattened before deduplicating copies of a page
(copies are identical, so the order is exact); the dedup shuffle then carries
the flat record columns, not whole bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.payload import encode_payload
from tidewater.operators.records import (
    classify_records,
    country_text,
    explode_records,
    flatten_records,
    parse_pages,
    postcode_kind,
)
from tidewater.operators.ordering import exact_percentile, micros_between
from tidewater.schemas import DEFAULT_TOPIC, FLAT_FIELDS
from tidewater.session import materialize, work_dir
from tidewater.sources.tables import distinct_positions, read_table
from tidewater.sources.topic import TopicSource, publish

RECORD_KEY = ["page_id", "position"]

# Offline topic: partitions messages are spread over, and the offset stride per page.
TOPIC_PARTITIONS = 6
PAGE_OFFSET_STRIDE = 1 << 24


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_runs")


def classified_records(page_df: DataFrame, *keep: str) -> DataFrame:
    """Every element of every usable page with its check result (``reason``)."""
    return classify_records(explode_records(parse_pages(page_df), "page_id", *keep))


def page_verdicts(page_df: DataFrame) -> DataFrame:
    """One row per distinct page: page_id, run_id, fetched_at, reason (NULL when usable)."""
    return (
        parse_pages(page_df)
        .select("page_id", "run_id", "fetched_at", F.col("page_reason").alias("reason"))
        .dropDuplicates(["page_id"])
    )


# ---------------------------------------------------------------- row-level jobs


def explode_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each usable page's results array, as JSON text."""
    exploded = explode_records(parse_pages(pages(spark, tables_dir)), "page_id", "run_id")
    return exploded.select(
        "page_id", "run_id", "position", F.to_json(F.col("element")).alias("element")
    ).dropDuplicates(RECORD_KEY)


def rejected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that cannot yield records, with why; other pages go on."""
    return page_verdicts(pages(spark, tables_dir)).where(F.col("reason").isNotNull())


def flatten_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records flattened into the 12-field flat user."""
    flat = flatten_records(classified_records(pages(spark, tables_dir)))
    return flat.dropDuplicates(RECORD_KEY)


def reject_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that fail validation, with the first failing check."""
    return (
        classified_records(pages(spark, tables_dir))
        .where(F.col("reason").isNotNull())
        .select("page_id", "position", "reason")
        .dropDuplicates(RECORD_KEY)
    )


def assign_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stable UUID-shaped id of every accepted record."""
    return flatten_user_records(spark, tables_dir).select("page_id", "position", "id")


def to_messages(flat: DataFrame, topic: str = DEFAULT_TOPIC, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Keyless topic messages for flat users (needs page_id, position, fetched_at).

    The JSON value holds exactly the 12 fields, nulls kept.  Partition and
    offset are derived from the record position, so a rerun publishes the same
    positions and (partition, offset) never repeats."""
    return flat.select(
        "page_id",
        "position",
        F.lit(None).cast("binary").alias("key"),
        encode_payload(*FLAT_FIELDS).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("page_id"), F.lit(partitions)).cast("int").alias("partition"),
        (F.col("page_id") * F.lit(PAGE_OFFSET_STRIDE) + F.col("position")).alias("offset"),
        F.col("fetched_at").alias("timestamp"),
    )


def encode_user_messages(
    spark: SparkSession, tables_dir: str, topic_dir: str | None = None
) -> DataFrame:
    """Serialise accepted users into keyless JSON messages, append them to the
    topic and return them with the record they came from."""
    flat = flatten_records(classified_records(pages(spark, tables_dir), "fetched_at"), "fetched_at")
    msgs = to_messages(flat.dropDuplicates(RECORD_KEY))
    target = topic_dir or work_dir(spark, "encoded_topic")
    msgs.write.mode("overwrite").parquet(target)
    staged = spark.read.parquet(target)
    publish(staged.drop("page_id", "position"), TopicSource(folder=target + "_topic"))
    return staged


# ---------------------------------------------------------------- counts


def _record_counts_per_page(page_df: DataFrame) -> DataFrame:
    """page_id, run_id, accepted and rejected record counts, one row per distinct page."""
    recs = (
        classified_records(page_df, "run_id")
        .select("page_id", "run_id", "position", F.col("reason").isNull().alias("ok"))
        .dropDuplicates(RECORD_KEY)
    )
    return recs.groupBy("page_id", "run_id").agg(
        F.count_if(F.col("ok")).alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"),
    )


def run_stats(run_df: DataFrame, page_df: DataFrame) -> DataFrame:
    """success, failed and total records per fetch run; runs without pages get zeros."""
    per_run = (
        _record_counts_per_page(page_df)
        .groupBy("run_id")
        .agg(F.sum("accepted").alias("success"), F.sum("rejected").alias("failed"))
    )
    return (
        run_df.select("run_id")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("success", F.lit(0)).cast("long").alias("success"),
            F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        )
        .withColumn("total", F.col("success") + F.col("failed"))
    )


def publish_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: records published, failed and fetched."""
    return run_stats(runs(spark, tables_dir), pages(spark, tables_dir))


def daily_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the runs' logical dates: runs, unsuccessful runs, pages
    landed and rejected, records accepted and rejected."""
    run_df = runs(spark, tables_dir).select(
        "run_id", F.to_date("logical_date").alias("day"), (F.col("state") != "success").alias("bad")
    )
    # Page verdicts and record counts both come from one parse of each body.
    parsed = materialize(
        parse_pages(pages(spark, tables_dir)).select("page_id", "run_id", "fetched_at", "page_reason", "results")
    )
    verdicts = (
        parsed.select("page_id", "run_id", F.col("page_reason").isNotNull().alias("rej")).dropDuplicates(["page_id"])
    )
    recs = (
        classify_records(explode_records(parsed, "page_id"))
        .select("page_id", "position", F.col("reason").isNull().alias("ok"))
        .dropDuplicates(RECORD_KEY)
        .groupBy("page_id")
        .agg(F.count_if(F.col("ok")).alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"))
    )
    per_page = verdicts.join(recs, "page_id", "left")
    per_run = per_page.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("rej")).alias("rejected_pages"),
        F.sum(F.coalesce("accepted", F.lit(0))).alias("accepted"),
        F.sum(F.coalesce("rejected", F.lit(0))).alias("rejected"),
    )
    joined = run_df.join(per_run, "run_id", "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.coalesce("bad", F.lit(True))).alias("unsuccessful_runs"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.sum("rejected_pages"), F.lit(0)).cast("long").alias("rejected_pages"),
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("long").alias("accepted"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )


def runs_without_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch runs that landed no page, and pages that belong to no known run."""
    run_df = runs(spark, tables_dir).select("run_id", "state")
    page_df = pages(spark, tables_dir).select("page_id", "run_id").dropDuplicates(["page_id"])
    lonely_runs = run_df.join(page_df.select("run_id").distinct(), "run_id", "left_anti").select(
        F.lit("run_without_page").alias("kind"), "run_id", F.lit(None).cast("long").alias("page_id"), "state"
    )
    orphans = page_df.join(run_df.select("run_id"), "run_id", "left_anti").select(
        F.lit("orphan_page").alias("kind"), "run_id", "page_id", F.lit(None).cast("string").alias("state")
    )
    return lonely_runs.unionByName(orphans)


def users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted users per country text as given in the raw record."""
    recs = (
        classified_records(pages(spark, tables_dir))
        .where(F.col("reason").isNull())
        .select("page_id", "position", country_text(F.col("element")).alias("country"))
        .dropDuplicates(RECORD_KEY)
    )
    return recs.groupBy("country").agg(F.count(F.lit(1)).alias("users"))


def postcode_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, how raw postcodes arrive: number, zero_text, text, null, absent."""
    recs = (
        classified_records(pages(spark, tables_dir))
        .where(F.col("reason").isNull())
        .select(
            "page_id",
            "position",
            country_text(F.col("element")).alias("country"),
            postcode_kind(F.col("element")).alias("kind"),
        )
        .dropDuplicates(RECORD_KEY)
    )
    return recs.groupBy("country", "kind").agg(F.count(F.lit(1)).alias("records"))


def publish_outbox_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted record with the number of messages that name it: ``ok``,
    ``lost`` or ``doubled``.  Messages for anything else are ``unexpected``, and
    those that name no record are counted in one row as ``untraced``."""
    records = classified_records(pages(spark, tables_dir)).where(F.col("reason").isNull())
    accepted = records.select(*RECORD_KEY).distinct().withColumn("_accepted", F.lit(True))
    named = F.col("page_id").isNotNull() & F.col("position").isNotNull()
    published = distinct_positions(read_table(spark, tables_dir, "published_messages"))
    counts = published.groupBy(*[F.when(named, F.col(k)).alias(k) for k in RECORD_KEY]).agg(F.count(F.lit(1)).alias("messages"))
    status = (
        F.when(F.col("page_id").isNull(), "untraced")
        .when(F.col("_accepted").isNull(), "unexpected")
        .when(F.col("messages") == 0, "lost")
        .when(F.col("messages") == 1, "ok")
        .otherwise("doubled")
    )
    both = accepted.join(counts, RECORD_KEY, "full_outer").withColumn("messages", F.coalesce("messages", F.lit(0)))
    return both.select(*RECORD_KEY, "messages", status.alias("status"))


def fetch_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schedule: runs, successes, retried runs, runs without a duration, and
    the mean, largest and (lower) median duration in seconds."""
    r = runs(spark, tables_dir).withColumn("_d", micros_between("started_at", "ended_at"))
    seconds = lambda c: c / F.lit(1_000_000.0)
    totals = r.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "success").alias("succeeded"),
        F.count_if(F.col("try_number") > 1).alias("retried"),
        F.count_if(F.col("_d").isNull()).alias("no_duration"),
        seconds(F.avg("_d")).alias("avg_seconds"),
        seconds(F.max("_d")).alias("max_seconds"),
    )
    median = exact_percentile(r, "dag_id", "_d", 50, "_median")
    return totals.join(median, "dag_id", "left").withColumn("median_seconds", seconds(F.col("_median"))).drop("_median")


def fetch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest stretches of minutes without a successful fetch, from the first to
    the last scheduled minute, and the failed attempts in them.

    Runs are counted per minute first, so the ordered pass sees one row for each
    minute with runs (half a million a year), however many runs there are."""
    per_minute = runs(spark, tables_dir).groupBy(F.unix_seconds(F.date_trunc("minute", "logical_date")).alias("at")).agg(
        F.count_if(F.col("state") == "success").alias("ok"), F.count(F.lit(1)).alias("runs")
    )
    covered = F.col("ok") > 0
    since = per_minute.withColumn("stretch", F.count_if(covered).over(Window.orderBy("at")))
    # Each stretch starts behind the covered minute that opens it and ends before the next one.
    stretches = since.groupBy("stretch").agg(
        F.min("at").alias("opened"),
        F.max("at").alias("seen"),
        (F.min("at") + F.when(F.max("ok") > 0, 60).otherwise(0)).alias("first"),
        F.coalesce(F.sum(F.when(~covered, F.col("runs"))), F.lit(0)).alias("attempts"),
    )
    last = F.coalesce(F.lead("opened").over(Window.orderBy("stretch")) - 60, "seen")
    return stretches.withColumn("last", last).where("last >= first").select(
        F.timestamp_seconds("first").alias("first_minute"),
        F.timestamp_seconds("last").alias("last_minute"),
        F.expr("(last - first) div 60 + 1").alias("minutes"),
        "attempts",
    )


# ----------------------------------------------------------------- DuckDB statements
# DuckDB statements over the landed tables that state what the jobs above
# return; the test suite compares the jobs with them.

RUN_DURATIONS_SQL = """
WITH r AS (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d FROM fetch_runs)
SELECT dag_id, count(*) AS runs, count(*) FILTER (WHERE state = 'success') AS succeeded,
       count(*) FILTER (WHERE try_number > 1) AS retried, count(*) FILTER (WHERE d IS NULL) AS no_duration,
       avg(d) AS avg_seconds, max(d) AS max_seconds, quantile_disc(d, 0.5) AS median_seconds
FROM r GROUP BY dag_id
"""

RUNS_AND_PAGES_UNMATCHED_SQL = """
WITH p AS (SELECT DISTINCT page_id, run_id FROM api_pages)
SELECT 'run_without_page' AS kind, r.run_id, CAST(NULL AS BIGINT) AS page_id, r.state
FROM fetch_runs r WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = r.run_id)
UNION ALL
SELECT 'orphan_page', p.run_id, p.page_id, CAST(NULL AS VARCHAR)
FROM p WHERE p.run_id IS NULL OR NOT EXISTS (SELECT 1 FROM fetch_runs r WHERE r.run_id = p.run_id)
"""

FETCH_OUTAGES_SQL = """
WITH tried AS (
  SELECT date_trunc('minute', logical_date) AS slot, count(*) AS runs, count(*) FILTER (WHERE state = 'success') AS ok
  FROM fetch_runs GROUP BY 1
), due AS (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 1 MINUTE)) AS slot FROM tried
), missed AS (
  SELECT slot, coalesce(runs, 0) AS runs, slot - row_number() OVER (ORDER BY slot) * INTERVAL 1 MINUTE AS stretch
  FROM due LEFT JOIN tried USING (slot) WHERE coalesce(ok, 0) = 0
)
SELECT min(slot) AS first_minute, max(slot) AS last_minute, count(*) AS minutes, sum(runs)::BIGINT AS attempts
FROM missed GROUP BY stretch
"""
