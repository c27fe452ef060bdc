"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves.  In each group (a source, say) every three consecutive nodes
are hashed into one, level by level, until one is left; the groups' digests are
joined into the root in the same way.  A row comes with the digests beside its
path to the root, so it can be checked later without reading any other row.

Nodes are numbered by one range partitioning, so a group may be of any size.
On each level fixed lags and leads within short stretches of neighbours give a
node its siblings, and the first node of each run hashes its parent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize, table_path

RUN = 3
# Neighbours that one window takes together: a multiple of RUN, so that no run is split.
STRETCH = RUN**4

DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values written one after another: ``-`` for null, else byte count, ``:`` and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The digest that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def numbered(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order``) and ``size`` within each group, which is never null.

    Rows are sorted over all tasks by group and order, so a large group is
    spread out; only one count per group and task is summed up."""
    rows = materialize(
        nodes.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", F.monotonically_increasing_id())
    )
    task = F.shiftright("_at", 33)
    counts = rows.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    counts = counts.select(
        "_group",
        "_task",
        (F.sum("_n").over(whole.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    joined = rows.join(counts, (F.col(group) == F.col("_group")) & (task == F.col("_task")))
    return joined.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_group", "_task", "_shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, size, node) with the digests before and after them in their run."""
    near = Window.partitionBy("tree", F.floor(F.col("place") / STRETCH)).orderBy("place")
    slot = F.col("place") % RUN
    beside = lambda step: F.coalesce(
        F.when((slot + step >= 0) & (slot + step < RUN) & (F.col("place") + step < F.col("size")), F.lead("node", step).over(near)), F.lit("")
    )
    return nodes.select(
        "*",
        F.concat(*[beside(-step) for step in range(RUN - 1, 0, -1)]).alias("before"),
        F.concat(*[beside(step) for step in range(1, RUN)]).alias("after"),
    )


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash the trees of ``nodes`` (tree, place, size, node, ...) level by level.

    Returns the levels with each node's siblings, from the leaves up, and the
    last digest of each tree (tree, node); a lone node is its own."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels: list[DataFrame] = []
    while largest > 1 or not levels:
        levels.append(materialize(_with_siblings(nodes)))
        lone = F.col("size") == 1
        nodes = levels[-1].where(F.col("place") % RUN == 0).select(
            "tree",
            (F.col("place") / RUN).cast("long").alias("place"),
            F.ceil(F.col("size") / RUN).alias("size"),
            F.when(lone, F.col("node")).otherwise(F.sha2(F.concat("before", "node", "after"), 256)).alias("node"),
        )
        largest = math.ceil(largest / RUN)
    return levels, nodes.select("tree", "node")


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with the columns of ``tops``, whose ``path`` is
    extended by the digests between each leaf and the last of its tree."""
    above = tops.withColumn("_above", F.lit(0).cast("long"))
    for k, level in reversed([*enumerate(levels)]):
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(PATH))
        below = level.withColumn("_above", (F.col("place") / RUN).cast("long")).join(above, ["tree", "_above"])
        below = below.withColumn("path", F.concat(step, "path")).drop("_above", "before", "after", "size", "node")
        above = below.withColumnRenamed("place", "_above") if k else below.drop("place")
    return above


def dataset_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Per row of ``leaves`` (any columns, with a digest ``leaf``): ``row``, a
    struct of its columns, the digests ``subroot`` and ``root``, and the ``path``
    between leaf and root.

    Leaves stand by ``order`` within their ``group``, nulls first and equal keys
    by digest.  Groups stand by their text, rows without a group first and as
    one of their own.  An empty table has no rows and no root."""
    rows = leaves.select(
        # A marked text is never null and keeps the order of the groups.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
        F.col(order).alias("key"),
        F.col("leaf").alias("node"),
        F.struct(*leaves.columns).alias("row"),
    )
    levels, tops = climb(numbered(rows, "tree", ["key", "node"]).drop("key"))
    tops = materialize(tops)
    trees = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", "node").alias("row"))
    upper, root = climb(numbered(trees, "tree", ["key"]).drop("key"))
    roots = descend(upper, root.select("tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path")))
    return descend(levels, roots.select("row.tree", F.col("row.node").alias("subroot"), "root", "path")).drop("tree")


def document_manifest(spark, tables_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which half of the texts lost their line breaks."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id",
        "source",
        row_digest(*[F.col(c) for c in DOCUMENT_COLUMNS]).alias("leaf"),
        row_digest(*[altered if c == "text" else F.col(c) for c in DOCUMENT_COLUMNS]).alias("found_leaf"),
    )
    # The texts are read once; from here on only digests are sorted and joined.
    manifest = dataset_manifest(materialize(leaves), "source", "doc_id").select("row.*", "subroot", "root", "path")
    checked = manifest.withColumn("folded_root", fold(F.col("found_leaf"), F.col("path")))
    proof = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(proof, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
