"""The stages of the corpus pipeline, one after the other, on a small table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mutegate.llm import segmentation


@pytest.fixture(scope="module")
def tables_dir(spark, data_dir, scratch):
    """Documents with copies, null ids and texts, and columns named like the
    operators' own."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    copies = docs.where("doc_id % 4 = 0").withColumn("doc_id", F.col("doc_id") + 100_000)
    odd = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    empty = docs.limit(2).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.col("doc_id") + 200_000)
    made = docs.union(copies).union(odd).union(empty).withColumns({c: F.lit(1) for c in ("taken", "_key", "component_id", "key")})
    made.write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{scratch}/corpus/labels.parquet")
    return f"{scratch}/corpus"


def test_each_stage_takes_effect(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, tables_dir)
        docs.write.parquet(f"{tables_dir}/{name}")
        docs = spark.read.parquet(f"{tables_dir}/{name}")
        kept[name] = docs.count()
        assert kept[name] > 0
        if name != "segmentation":
            assert docs.columns == columns
            assert docs.join(before.select("doc_id", "text"), "text", "left_anti").where("text is not null").isEmpty()
    assert kept["exact_dedup"] < kept["quality"]
    texts = spark.read.parquet(f"{tables_dir}/exact_dedup").groupBy(F.lower("text")).count()
    assert texts.where("count > 1").isEmpty()

    # A document that was taken twice is cut in different ways each time.
    mixed = before.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(F.length("text")).alias("length"))
    cuts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"), F.countDistinct("ids").alias("distinct"))
    twice = mixed.join(cuts, "doc_id").where("n = 2 and length > 200")
    assert not twice.isEmpty()
    assert twice.where("rows <> 2 * %d or distinct <> rows" % segmentation.SAMPLES).isEmpty()
