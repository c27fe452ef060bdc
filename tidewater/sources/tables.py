"""Landed input tables (one Parquet dataset per name under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import POSITION
from tidewater.session import configure, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per topic position.  Rows landed twice are identical copies, so
    keeping any one is exact.  Project to the needed columns before calling:
    the shuffle then carries only those."""
    return messages.dropDuplicates(POSITION)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page id (a page landed twice is an identical copy)."""
    return pages.dropDuplicates(["page_id"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # AnalysisException: path not found / unable to infer
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
