"""Capacity planning and alerting over broker traffic: a per-partition volume
forecast and per-minute rate anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.offsets import PART
from tidewater.plans.topic_health import checked_messages
from tidewater.schemas import POSITION
from tidewater.sources.tables import distinct_positions, read_table

# Weight decay per day of the volume forecast (exponentially weighted mean).
DECAY = 0.7
# A minute is flagged when its count departs from the expected rate by this many
# Poisson standard deviations and by at least MIN_EXCESS messages.
Z_LIMIT = 4.0
MIN_EXCESS = 2


def message_volume_forecast(spark: SparkSession, tables_dir: str, decay: float = DECAY) -> DataFrame:
    """Next-day message volume per partition: an exponentially weighted mean of
    past daily counts (days without messages count as zero), with a band of
    two weighted standard deviations."""
    m = distinct_positions(
        read_table(spark, tables_dir, "topic_messages").select(*POSITION, F.to_date("timestamp").alias("day"))
    )
    daily = m.groupBy(*PART, "day").agg(F.count(F.lit(1)).alias("messages"))
    span = daily.groupBy(*PART).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    grid = span.select(*PART, "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    series = grid.join(daily, [*PART, "day"], "left").withColumn("messages", F.coalesce("messages", F.lit(0)))
    w = F.pow(F.lit(decay), F.datediff("last_day", "day"))
    agg = series.groupBy(*PART, "last_day").agg(
        (F.sum(w * F.col("messages")) / F.sum(w)).alias("mean"),
        (F.sum(w * F.col("messages") * F.col("messages")) / F.sum(w)).alias("sq"),
        F.count(F.lit(1)).alias("history_days"),
    )
    sd = F.sqrt(F.greatest(F.col("sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    return agg.select(
        *PART,
        F.date_add("last_day", 1).alias("forecast_day"),
        F.col("mean").alias("forecast_messages"),
        F.greatest(F.col("mean") - 2 * sd, F.lit(0.0)).alias("low"),
        (F.col("mean") + 2 * sd).alias("high"),
        "history_days",
    )


def message_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose message or reject count departs from the usual rate for
    that hour of day (learned over the whole history, quiet minutes included)."""
    m = checked_messages(spark, tables_dir).select(
        F.date_trunc("minute", "kafka_ts").alias("window_start"), F.col("reason").isNotNull().alias("rej")
    )
    per_minute = m.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("rej").alias("rejects")
    )
    bounds = per_minute.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("window_start"))
    series = grid.join(per_minute, "window_start", "left").select(
        "window_start",
        F.hour("window_start").alias("hour"),
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("rejects", F.lit(0)).alias("rejects"),
    )
    usual = series.groupBy("hour").agg(
        F.avg("messages").alias("expected_messages"), F.avg("rejects").alias("expected_rejects")
    )
    s = series.join(F.broadcast(usual), "hour")

    def z(x: str, lam: str):
        return (F.col(x) - F.col(lam)) / F.sqrt(F.greatest(F.col(lam), F.lit(1e-9)))

    s = s.withColumn("message_z", z("messages", "expected_messages")).withColumn(
        "reject_z", z("rejects", "expected_rejects")
    )
    kind = (
        F.when(
            (F.col("reject_z") >= Z_LIMIT) & (F.col("rejects") - F.col("expected_rejects") >= MIN_EXCESS),
            F.lit("high_rejects"),
        )
        .when(
            (F.col("message_z") >= Z_LIMIT) & (F.col("messages") - F.col("expected_messages") >= MIN_EXCESS),
            F.lit("high_volume"),
        )
        .when(
            (F.col("message_z") <= -Z_LIMIT) & (F.col("expected_messages") - F.col("messages") >= MIN_EXCESS),
            F.lit("low_volume"),
        )
    )
    return s.withColumn("anomaly", kind).where(F.col("anomaly").isNotNull()).select(
        "window_start", "messages", "rejects", "expected_messages", "expected_rejects", "message_z", "reject_z", "anomaly"
    )
