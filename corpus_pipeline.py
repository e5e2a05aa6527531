"""From raw documents to training samples, in stages.

Each stage reads what its predecessor kept and is written as a table, so a lost
executor or a stopped run costs one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.llm import content_sort, near_duplicates, quality, segmentation, source_mix
from mutegate.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return content_sort.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target mix of sources takes them."""
    return source_mix.take_mix(docs)


def segment(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled subword segmentations of every document that is left. Copies that
    the mix took of one document are numbered, so that each is cut differently."""
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return segmentation.encode_samples(docs, seed=F.row_number().over(same) - 1)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("segmentation", segment),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
