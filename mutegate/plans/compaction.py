"""Shorter rule logs that moderate every later message as the full ones do.

Brokers compact a log by keeping the last record of each key. Here that would
lose rules: block-list records add to the ones before, and a lifted word still
counts as banned where lifts are ignored. So each owner gets one record with the
whole list, and each word that was ever banned keeps its ban, followed by a lift
if that is how it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.operators import wire
from mutegate.operators.blocking import merge_block_lists
from mutegate.session import work_dir
from mutegate.sources import tables


def compact_block_updates(block_updates: DataFrame) -> DataFrame:
    """``key, pos, value``: one raw record per list owner."""
    merged = merge_block_lists(block_updates).withColumnRenamed("last_seq", "seq")
    return wire.encode_block_updates(merged).select("key", F.lit(0).alias("pos"), "value")


def compact_word_updates(word_updates: DataFrame) -> DataFrame:
    """``key, pos, value``: the ban of each exact word that ever had one, at
    ``pos`` 0, and at 1 a lift if the word's last flag is one. Deletion markers
    change nothing."""
    flagged = word_updates.where(F.col("word").isNotNull() & F.col("banned").isNotNull())
    words = flagged.groupBy("word").agg(F.bool_or("banned").alias("ever"), F.max_by("banned", "seq").alias("last"))
    flags = F.when(F.col("last"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
    kept = words.where("ever").select("word", F.posexplode(flags).alias("seq", "banned"))
    return wire.encode_word_updates(kept).select("key", F.col("seq").alias("pos"), "value")


def compact_raw_log(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Write the compacted rule logs of raw ``records`` to ``out_dir/compacted``
    and return them as ``topic, key, pos, value``. Records of one key are to be
    sent in the order of ``pos``. Undecodable ones go to ``out_dir/quarantine``."""
    topics = (tables.TOPIC_BLOCK_UPDATES, tables.TOPIC_WORD_UPDATES)
    wire.parse_records(records.where(F.col("topic").isin(*topics))).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    wire.rejects_of(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    blocks = compact_block_updates(wire.block_updates_of(parsed))
    words = compact_word_updates(wire.word_updates_of(parsed))
    both = [rows.select(F.lit(topic).alias("topic"), "*") for topic, rows in zip(topics, (blocks, words))]
    both[0].unionByName(both[1]).write.mode("overwrite").parquet(f"{out_dir}/compacted")
    return spark.read.parquet(f"{out_dir}/compacted")


def compact_rule_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule logs of the raw message log, as short as they can be without a
    change to moderation."""
    records = tables.read_table(spark, tables_dir, "wire_records")
    return compact_raw_log(spark, records, work_dir(spark, "compact_rule_logs"))
