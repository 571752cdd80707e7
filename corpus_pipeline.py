"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

``run(spark, data_dir)`` works on the ``documents`` table of a folder, with its ``labels`` and
``benchmark`` tables. Each stage is written to the shared folder, and the next one reads what it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.llm.decontaminate import drop_contaminated
from trialframe.llm.exact_dedup import drop_exact_duplicates
from trialframe.llm.packing import default_tokenizer, pack_documents
from trialframe.llm.quality import drop_low_quality
from trialframe.llm.simhash import drop_near_duplicates
from trialframe.llm.tables import stored
from trialframe.session import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones accepts."""
    return drop_low_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints (3-word shingles, up to 2 bits apart)."""
    return drop_near_duplicates(docs, words_per_shingle=3, max_bits=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
