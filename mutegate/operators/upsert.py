"""Upserts of the rule tables by key.

The stored block-list table and word-flag table are folds of their logs, so
applying newly arrived records is a merge of the stored row with the fold
of the new records: a full outer join by key, no re-read of the whole log.
Both merges are idempotent (replayed records change nothing), which is what
lets a stream apply them once per micro-batch and survive replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutegate.operators.blocking import merge_block_lists
from mutegate.operators.words import latest_word_flags


def upsert_block_lists(stored: DataFrame, new_records: DataFrame) -> DataFrame:
    """Merge new block-list records into a stored ``merge_block_lists`` table.

    A new key is inserted; an existing key keeps its ``user_name``, gets the
    new elements appended in ``seq`` order without exact duplicates, and its
    ``last_seq`` raised.
    """
    s = stored.select(
        "key",
        F.col("user_name").alias("s_name"),
        F.col("blocked_users").alias("s_list"),
        F.col("last_seq").alias("s_last"),
        F.lit(True).alias("s_present"),
    )
    d = merge_block_lists(new_records).select(
        "key",
        F.col("user_name").alias("d_name"),
        F.col("blocked_users").alias("d_list"),
        F.col("last_seq").alias("d_last"),
    )
    empty = F.array().cast("array<string>")
    j = s.join(d, "key", "full_outer")
    return j.select(
        "key",
        F.when(F.col("s_present"), F.col("s_name")).otherwise(F.col("d_name")).alias("user_name"),
        F.array_distinct(F.concat(F.coalesce("s_list", empty), F.coalesce("d_list", empty))).alias("blocked_users"),
        F.greatest("s_last", "d_last").alias("last_seq"),
    )


def upsert_word_flags(stored: DataFrame, new_records: DataFrame) -> DataFrame:
    """Merge new word records into a stored ``latest_word_flags`` table: per
    exact word the flag with the larger ``seq`` wins, so order and replays
    do not matter."""
    s = stored.select("word", F.col("banned").alias("s_banned"), F.col("seq").alias("s_seq"))
    d = latest_word_flags(new_records).select("word", F.col("banned").alias("d_banned"), F.col("seq").alias("d_seq"))
    j = s.join(d, "word", "full_outer")
    take_new = F.col("s_seq").isNull() | (F.col("d_seq").isNotNull() & (F.col("d_seq") > F.col("s_seq")))
    return j.select(
        "word",
        F.when(take_new, F.col("d_banned")).otherwise(F.col("s_banned")).alias("banned"),
        F.when(take_new, F.col("d_seq")).otherwise(F.col("s_seq")).alias("seq"),
    )
