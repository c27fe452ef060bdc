"""Version histories (type-2 slowly changing dimension) per key.

A key may hold a large share of all messages, so a window over all of one
key's messages would run in one task.  Messages are cut into time buckets per
key instead: ordering happens inside a (key, bucket), and one summary row per
bucket carries the previous bucket's last value and the counts forward.
Buckets follow the leading order column (the timestamp), so bucket order and
version order agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

# Width of a time bucket (one hour).
BUCKET_MICROS = 3_600 * 1_000_000


def _same(fields: list[str], prev: Column) -> Column:
    """All fields equal to those of ``prev`` (NULL equals NULL)."""
    return reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(prev.getField(f)) for f in fields])


def mark_changes(
    versions: DataFrame, key: str, ts: str, tie: list[str], fields: list[str], bucket_micros: int = BUCKET_MICROS
) -> DataFrame:
    """Add ``_prev`` (the fields of the key's previous message, NULL for the
    first) and ``_start`` (the message opens a new version: first, or some
    field differs from the previous message)."""
    order = [ts, *tie]
    d = materialize(versions.withColumn("_bucket", F.floor(F.unix_micros(ts) / F.lit(bucket_micros)).cast("long")))
    vals = F.struct(*[F.col(f) for f in fields])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    d = d.withColumn("_prev_in", F.lag(vals).over(in_bucket))
    last = (
        d.groupBy(key, "_bucket")
        .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], vals.alias("v"))).alias("_m"))
        .select(key, "_bucket", F.col("_m.v").alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
        .select(key, "_bucket", "_carry")
    )
    d = d.join(last, [key, "_bucket"]).withColumn("_prev", F.coalesce("_prev_in", "_carry")).drop("_prev_in", "_carry")
    return d.withColumn("_start", F.col("_prev").isNull() | ~_same(fields, F.col("_prev")))


def versions_from_changes(marked: DataFrame, key: str, ts: str, tie: list[str], fields: list[str]) -> DataFrame:
    """One row per version: key, version (1, 2, ...), fields, valid_from,
    valid_to (next version's valid_from) and is_current."""
    order = [ts, *tie]
    starts = materialize(marked.where(F.col("_start")))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    starts = starts.withColumn("_local", F.row_number().over(in_bucket)).withColumn(
        "_next_in", F.lead(ts).over(in_bucket)
    )
    per_key = Window.partitionBy(key).orderBy("_bucket")
    sums = (
        starts.groupBy(key, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_next_b", F.first("_first", ignorenulls=True).over(per_key.rowsBetween(1, Window.unboundedFollowing)))
        .select(key, "_bucket", "_before", "_next_b")
    )
    out = starts.join(sums, [key, "_bucket"])
    valid_to = F.coalesce("_next_in", "_next_b")
    return out.select(
        key,
        (F.col("_before") + F.col("_local")).cast("int").alias("version"),
        *fields,
        F.col(ts).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def field_changes(marked: DataFrame, key: str, fields: list[str], spark) -> DataFrame:
    """Per field: changes between consecutive versions, and keys with a change."""
    later = marked.where(F.col("_start") & F.col("_prev").isNotNull())
    flags = F.array(
        *[F.when(~F.col(f).eqNullSafe(F.col("_prev").getField(f)), F.lit(f)) for f in fields]
    )
    changed = later.select(key, F.explode(flags).alias("field")).where(F.col("field").isNotNull())
    counts = changed.groupBy("field").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct(key).alias("ids_changed")
    )
    names = spark.createDataFrame([(f,) for f in fields], "field string")
    return names.join(counts, "field", "left").select(
        "field",
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
        F.coalesce("ids_changed", F.lit(0)).cast("long").alias("ids_changed"),
    )
