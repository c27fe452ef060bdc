"""Session settings and the shared work folder.

Jobs that write (reject tables, micro-batch logs, checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage on a cluster.  Callers may pass explicit locations instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on.  UTC makes window and date boundaries UTC;
# duplicate keys in a landed JSON body keep their last value.  Streams keep their
# state in RocksDB, so it may outgrow an executor's memory.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Every partition of a stream's state costs time in each micro-batch, and reports to the
# driver tens of kilobytes, however few rows it gets.
STATE_PARTITIONS = 24
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; returns the session.  The RDD
    checkpoint folder follows ``spark.checkpoint.dir`` when only that is set."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: the server's spark.checkpoint.dir applies
        return spark
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            context.setCheckpointDir(root)
    return spark


@contextmanager
def few_state_partitions(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Streams started inside keep their state in at most ``STATE_PARTITIONS``
    partitions, and run with the other ``settings``."""
    settings = {**settings, SHUFFLE_PARTITIONS: min(STATE_PARTITIONS, int(spark.conf.get(SHUFFLE_PARTITIONS)))}
    before = {key: spark.conf.get(key) for key in settings}
    try:  # a stream keeps the settings it was started with
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or pass explicit output locations)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Compute ``df`` once and read it back from the checkpoint folder.

    For an intermediate result that several branches of a plan read: without
    it each branch would recompute it from the source (Spark reuses identical
    shuffles only in part).  It also cuts the lineage, so a lost executor does
    not send recomputation back to the source."""
    configure(df.sparkSession)
    return df.checkpoint(eager=True)


def counts_and_total(counts, column: str):
    """Grouped ``counts``, computed once, and the sum of ``column`` over them."""
    counts = materialize(counts)
    return counts, float(counts.agg({column: "sum"}).first()[0] or 0)
