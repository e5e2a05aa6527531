"""Rule-table jobs: fold the two change logs into the tables moderation reads.

``write_block_lists`` and ``write_word_flags`` store the folded tables;
``upsert_*_job`` shows the incremental path: the table stored up to a cut
point is brought up to date with only the records that arrived after it.
Plain Parquet has no in-place MERGE, so an upsert writes the next version of
the table beside the previous one (``v=<n>``), and readers take the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.operators import blocking, upsert, versions, words
from mutegate.session import work_dir
from mutegate.sources import tables


def write_block_lists(block_updates: DataFrame, path: str) -> None:
    """Store the folded block-list table at ``path``."""
    blocking.merge_block_lists(block_updates).write.mode("overwrite").parquet(path)


def write_word_flags(word_updates: DataFrame, path: str) -> None:
    """Store the word-flag table at ``path``."""
    words.latest_word_flags(word_updates).write.mode("overwrite").parquet(path)


def merge_block_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the block-list log and store the rule table."""
    bu = tables.block_updates(spark, tables_dir)
    path = work_dir(spark, "block_lists")
    write_block_lists(bu, path)
    return spark.read.parquet(path)


def latest_word_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the word-rule log and store the flag table."""
    wu = tables.word_updates(spark, tables_dir)
    path = work_dir(spark, "word_flags")
    write_word_flags(wu, path)
    return spark.read.parquet(path)


def block_list_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's merged list after every update record."""
    return blocking.block_list_history(tables.block_updates(spark, tables_dir))


def block_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-folded block edges ``(key, blocked, since)``."""
    return blocking.block_edges(tables.block_updates(spark, tables_dir))


def banned_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact words whose latest flag is a ban (lifts honoured)."""
    return words.banned_words(tables.word_updates(spark, tables_dir))


def ever_banned_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact word ever banned (the add-only set)."""
    return words.ever_banned_words(tables.word_updates(spark, tables_dir))


def word_flag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flag change with the next change of the same exact word."""
    return words.word_flag_history(tables.word_updates(spark, tables_dir))


def dictionary_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the folded banned set as seq intervals (lifts honoured)."""
    return versions.dictionary_versions(tables.word_updates(spark, tables_dir))


def median_seq(log: DataFrame) -> int:
    """Approximate median of ``seq`` (a distributed sketch, one number back)."""
    return int(log.agg(F.percentile_approx("seq", 0.5, 10000)).first()[0])


def upsert_block_lists_job(spark: SparkSession, block_updates: DataFrame, table_dir: str, cut: int | None = None) -> DataFrame:
    """Store the block-list table as of ``cut`` (version 0), then upsert the
    records after ``cut`` into it (version 1); return the latest version."""
    if cut is None:
        cut = median_seq(block_updates)
    write_block_lists(block_updates.where(F.col("seq") <= cut), f"{table_dir}/v=0")
    stored = spark.read.parquet(f"{table_dir}/v=0")
    merged = upsert.upsert_block_lists(stored, block_updates.where(F.col("seq") > cut))
    merged.write.mode("overwrite").parquet(f"{table_dir}/v=1")
    return spark.read.parquet(f"{table_dir}/v=1")


def upsert_word_flags_job(spark: SparkSession, word_updates: DataFrame, table_dir: str, cut: int | None = None) -> DataFrame:
    """As :func:`upsert_block_lists_job`, for the word-flag table."""
    if cut is None:
        cut = median_seq(word_updates)
    write_word_flags(word_updates.where(F.col("seq") <= cut), f"{table_dir}/v=0")
    stored = spark.read.parquet(f"{table_dir}/v=0")
    merged = upsert.upsert_word_flags(stored, word_updates.where(F.col("seq") > cut))
    merged.write.mode("overwrite").parquet(f"{table_dir}/v=1")
    return spark.read.parquet(f"{table_dir}/v=1")


def upsert_block_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the block lists as of the median seq, then upsert the rest."""
    bu = tables.block_updates(spark, tables_dir)
    return upsert_block_lists_job(spark, bu, work_dir(spark, "block_lists_upsert"))


def upsert_word_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the word flags as of the median seq, then upsert the rest."""
    wu = tables.word_updates(spark, tables_dir)
    return upsert_word_flags_job(spark, wu, work_dir(spark, "word_flags_upsert"))
