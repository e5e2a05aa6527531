"""A whole exchange from requests to inboxes: rules are published first, then
the drafts within quota, and these are moderated under all rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mutegate.operators.blocking import SNAPSHOT
from mutegate.plans import admin
from mutegate.plans.jobs import ModerationRun, run_moderation
from mutegate.plans.moderate import ROUTE_BLOCKED, ROUTE_DELIVERED
from mutegate.session import work_dir
from mutegate.sources import tables


def run_exchange(
    spark: SparkSession, drafts: DataFrame, limits: DataFrame, block_requests: DataFrame, word_requests: DataFrame, out_dir: str
) -> ModerationRun:
    """Write, under ``out_dir``, the logs ``block_updates``, ``word_updates`` and
    ``chat_messages``, and the blocked, delivered and quarantine tables in
    ``moderated``. Every rule is there before the first message."""
    blocks = admin.publish_block_updates_job(spark, block_requests, 0, f"{out_dir}/block_updates")
    words = admin.publish_word_updates_job(spark, word_requests, 0, f"{out_dir}/word_updates")
    admin.publish_messages_job(spark, drafts, limits, f"{out_dir}/chat_messages")
    sent = spark.read.parquet(f"{out_dir}/chat_messages")
    return run_moderation(spark, sent, blocks, words, f"{out_dir}/moderated", timing=SNAPSHOT, on_error="divert")


def exchange_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the requested rules and the drafts within quota, moderate them,
    and return all valid messages."""
    names = ("chat_messages", "sender_limits", "block_requests", "word_requests")
    run = run_exchange(spark, *(tables.read_table(spark, tables_dir, n) for n in names), work_dir(spark, "exchange"))
    found = run.table(spark, ROUTE_BLOCKED).unionByName(run.table(spark, ROUTE_DELIVERED))
    return found.select("seq", "key", "sender", "receiver", "content", "blocked")
