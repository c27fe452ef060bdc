"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) that works on everything its
predecessor kept.  ``run`` writes each stage's result to the shared work folder
and reads it back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import without_benchmark_passages
from tidewater.llm.packing import pack_documents
from tidewater.llm.personal_data import mask_personal_data
from tidewater.llm.quality import TRAINING_TEXTS, fit_quality, keep_good_texts, sampled_labels
from tidewater.llm.similarity_join import one_of_each_group
from tidewater.llm.texts import tokenizer_file
from tidewater.session import table_path, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds poor."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return keep_good_texts(docs, fit_quality(sampled_labels(docs, labels, "quality", TRAINING_TEXTS)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and bring ``n_chars`` up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, "n_chars")).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", hide_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces with their token ids."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
