"""Numbering and percentiles within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize


def number_in_order(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place (from 0) by ``order`` within its ``group``.

    Rows are range-partitioned by group and order, so a large group is spread
    over tasks; only one count per group and task is summed up.  Groups are
    never null and places of equal rows are open."""
    keys = list(dict.fromkeys([group, *order]))
    rows = materialize(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    )
    rows = rows.withColumn("_task", F.shiftright("_at", 33))  # the upper bits of the id number the task
    counts = rows.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_task")) - F.col("_n")
    counts = counts.select(group, "_task", (before - F.col("_first")).alias("_shift"))
    return rows.join(counts, [group, "_task"]).withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def exact_percentile(values: DataFrame, group: str, value: str, percent: int, name: str, coarse: int = 1_000_000) -> DataFrame:
    """Per ``group``, ``name``: the smallest whole ``value`` that at least
    ``percent`` of the group's values do not exceed; null values are left out.

    Equal values are counted first.  Running sums over ranges of ``coarse``
    values find the range that holds the answer, and only that one is looked at
    value by value, so no task needs all values of a group."""
    counts = materialize(
        values.where(F.col(value).isNotNull())
        .groupBy(group, F.col(value).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_range", F.floor(F.col("_value") / coarse))
    )
    whole = Window.partitionBy(group)
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_in")).select(
        group,
        "_range",
        (F.sum("_in").over(whole.orderBy("_range")) - F.col("_in")).alias("_before"),
        "_in",
        F.ceil(F.sum("_in").over(whole) * percent / F.lit(100)).alias("_wanted"),
    )
    found = ranges.where((F.col("_before") < F.col("_wanted")) & (F.col("_wanted") <= F.col("_before") + F.col("_in")))
    reached = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_range").orderBy("_value"))
    inside = counts.join(found, [group, "_range"]).withColumn("_reached", reached)
    return inside.where(F.col("_reached") >= F.col("_wanted")).groupBy(group).agg(F.min("_value").alias(name))


def micros_between(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end``, as a whole number."""
    return F.unix_micros(end) - F.unix_micros(start)
