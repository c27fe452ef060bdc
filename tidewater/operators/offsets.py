"""Offset arithmetic over topic partitions, written so that no step needs a
whole topic partition in one task.

A topic partition can hold a large share of all messages (a third, say), so
per-partition windows ordered by offset would run in a single task.  Instead
offsets are cut into fixed blocks: exact work happens inside a block, and only
one summary row per block crosses block boundaries.

Offset ranges (micro-batch commits) are matched to messages with a binned
equi-join: each range is exploded into the bins it covers, then joined on
(topic, partition, bin) and filtered, so no range is compared with messages
outside its bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

# Offsets per block for block-wise ordering; a block is ordered in one task.
BLOCK = 1 << 20
# Offsets per bin for matching ranges; a committed range spans a few bins.
BIN = 1 << 14

PART = ["topic", "partition"]


def with_block(df: DataFrame, block: int = BLOCK) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)).cast("long"))


def ranges_to_bins(ranges: DataFrame, bin_size: int = BIN) -> DataFrame:
    """Explode offset ranges [start_offset, end_offset) into the bins they touch."""
    first = F.floor(F.col("start_offset") / F.lit(bin_size)).cast("long")
    last = F.floor((F.col("end_offset") - 1) / F.lit(bin_size)).cast("long")
    return ranges.where(F.col("end_offset") > F.col("start_offset")).withColumn(
        "_bin", F.explode(F.sequence(first, last))
    )


def match_ranges(messages: DataFrame, ranges: DataFrame, range_cols: list[str], bin_size: int = BIN) -> DataFrame:
    """Inner join of messages with the ranges that contain their offset
    (same topic and partition, start_offset <= offset < end_offset)."""
    distinct_ranges = ranges.select(*PART, "start_offset", "end_offset", *range_cols).distinct()
    binned = ranges_to_bins(distinct_ranges, bin_size)
    msgs = messages.withColumn("_bin", F.floor(F.col("offset") / F.lit(bin_size)).cast("long"))
    joined = msgs.join(binned, [*PART, "_bin"])
    return joined.where(
        (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    ).drop("_bin", "start_offset", "end_offset")


def mark_done(messages: DataFrame, commits: DataFrame, bin_size: int = BIN) -> DataFrame:
    """Add ``done``: true when a committed range (non-NULL committed_at) covers
    the message's position.  Committed ranges of one partition do not overlap,
    but a semi-join keeps this exact even if they did."""
    messages = materialize(messages)
    committed = commits.where(F.col("committed_at").isNotNull())
    covered = match_ranges(messages.select(*PART, "offset"), committed, []).dropDuplicates([*PART, "offset"])
    return messages.join(covered.withColumn("done", F.lit(True)), [*PART, "offset"], "left").withColumn(
        "done", F.coalesce(F.col("done"), F.lit(False))
    )


def offset_gaps(positions: DataFrame, block: int = BLOCK) -> DataFrame:
    """Missing offsets between consecutive distinct offsets of each partition:
    topic, partition, gap_start, gap_end, missing."""
    d = materialize(with_block(positions.select(*PART, "offset").distinct(), block))
    inner_w = Window.partitionBy(*PART, "_block").orderBy("offset")
    inner = d.withColumn("_prev", F.lag("offset").over(inner_w)).where(
        F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev") > 1)
    )
    blocks = d.groupBy(*PART, "_block").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    outer_w = Window.partitionBy(*PART).orderBy("_block")
    outer = blocks.withColumn("_prev", F.lag("_hi").over(outer_w)).where(
        F.col("_prev").isNotNull() & (F.col("_lo") - F.col("_prev") > 1)
    ).withColumnRenamed("_lo", "offset")
    gaps = inner.select(*PART, "_prev", "offset").unionByName(outer.select(*PART, "_prev", "offset"))
    return gaps.select(
        *PART,
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def prior_max(positions: DataFrame, value: str, out: str, block: int = BLOCK) -> DataFrame:
    """Add ``out``: the largest ``value`` among smaller offsets of the same
    partition (NULL for the first offset).  Rows must be distinct positions."""
    d = materialize(with_block(positions, block))
    in_block = F.max(value).over(
        Window.partitionBy(*PART, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        d.groupBy(*PART, "_block")
        .agg(F.max(value).alias("_bmax"))
        .withColumn(
            "_carry",
            F.max("_bmax").over(
                Window.partitionBy(*PART).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*PART, "_block", "_carry")
    )
    return (
        d.withColumn("_in", in_block)
        .join(carried, [*PART, "_block"])
        .withColumn(out, F.greatest("_in", "_carry"))
        .drop("_in", "_carry", "_block")
    )


def dense_ranks(positions: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``rank`` (0-based) of each distinct offset within its partition."""
    d = materialize(with_block(positions, block))
    local = F.row_number().over(Window.partitionBy(*PART, "_block").orderBy("offset")) - 1
    counts = (
        d.groupBy(*PART, "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy(*PART).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*PART, "_block", "_before")
    )
    return (
        d.withColumn("_local", local)
        .join(counts, [*PART, "_block"])
        .withColumn("rank", (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_block", "_before", "_local")
    )


def assign_batches(positions: DataFrame, cap: int, block: int = BLOCK) -> DataFrame:
    """Cut distinct positions into micro-batches of at most ``cap`` messages.

    Messages are ordered by (chunk, topic, partition, offset), where chunk is a
    message's rank in its partition divided by ``cap``, and every ``cap``
    consecutive messages of that order form one batch.  So batches are full
    except the last, ids run 0, 1, 2, ... without gaps, a partition's offsets
    never go back to an earlier batch, and the messages a batch takes from one
    partition are a contiguous run of that partition (its offset range holds
    no message of another batch).  Only one summary row per chunk is ordered
    globally."""
    ranked = materialize(
        dense_ranks(positions.select(*PART, "offset"), block).withColumn(
            "_chunk", F.floor(F.col("rank") / F.lit(cap)).cast("long")
        )
    )
    chunks = ranked.groupBy("_chunk", *PART).agg(F.count(F.lit(1)).alias("_n"))
    starts = chunks.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_chunk", *PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_chunk", *PART, "_start")
    numbered = ranked.join(starts, ["_chunk", *PART]).withColumn(
        "_global", F.col("_start") + F.col("rank") - F.col("_chunk") * F.lit(cap)
    )
    return numbered.select(*PART, "offset", F.floor(F.col("_global") / F.lit(cap)).cast("long").alias("batch_id"))
