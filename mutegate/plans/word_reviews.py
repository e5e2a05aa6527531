"""What admins look at before they change the banned words.

- words that are banned and yet readable, because something is glued to them;
- words worth banning, by the company they keep;
- what a requested ban would mask in the mail delivered so far.

All three start from the delivered messages of one moderation run as of
arrival, lifts ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.functions.text import letter_runs
from mutegate.operators.masking import folded_pieces
from mutegate.operators.words import ever_banned_words, mask_rules
from mutegate.plans.admin import word_rule_changes
from mutegate.plans.moderate import ROUTE_DELIVERED, moderate_routed
from mutegate.session import materialize
from mutegate.sources import tables


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    read = (tables.messages, tables.block_updates, tables.word_updates)
    return moderate_routed(*(log(spark, tables_dir) for log in read)).where(F.col("route") == ROUTE_DELIVERED)


def _in_force(words: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``words`` (``seq``, ``word`` folded) with the rules
    that arrived before the message."""
    return words.join(rules, (words["word"] == rules["word_fold"]) & (rules["lo"] < words["seq"]), how)


def escaped_words(delivered: DataFrame, rules: DataFrame) -> DataFrame:
    """``seq, pos, token, word``: letter runs of delivered content that equal a
    word banned earlier, ignoring case. ``pos`` numbers all runs from 0."""
    runs = delivered.select("seq", F.posexplode(letter_runs("content")).alias("pos", "token"))
    return _in_force(runs.withColumn("word", fold("token")), rules, "left_semi")


def escaped_banned_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banned words that receivers can still read, so that admins see what
    punctuation or a newline lets through."""
    return escaped_words(_delivered(spark, tables_dir), mask_rules(tables.word_updates(spark, tables_dir)))


def score_candidates(delivered: DataFrame, word_updates: DataFrame) -> DataFrame:
    """``word, messages, masked, score`` for each folded word of delivered
    content that was never banned. The score is the share of its messages that
    had a piece masked, relative to that share among all messages."""
    rows = materialize(delivered.select("content", (F.col("masks") > 0).alias("masked")), "delivered_content")
    n, n_masked = rows.agg(F.count("*"), F.count_if("masked")).first()
    words = rows.select("masked", F.explode(F.array_distinct(F.transform(letter_runs("content"), fold))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("messages"), F.count_if("masked").alias("masked"))
    banned = ever_banned_words(word_updates).select(fold("word").alias("banned_fold")).distinct()
    usual = F.lit(n_masked / n if n_masked else None).cast("double")
    counts = counts.join(banned, F.col("word") == F.col("banned_fold"), "left_anti")
    return counts.withColumn("score", F.col("masked") / F.col("messages") / usual)


def ban_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to consider for a ban: those that stand unusually often in messages
    in which something else was masked."""
    return score_candidates(_delivered(spark, tables_dir), tables.word_updates(spark, tables_dir))


def preview_bans(delivered: DataFrame, rules: DataFrame, changes: DataFrame) -> DataFrame:
    """``batch_id, word, masks, messages, receivers`` for each ban among the
    ``changes``: the pieces of delivered content it would mask that are not
    masked already, each ban judged alone."""
    bans = changes.where("banned").select("batch_id", "word", fold("word").alias("ban_fold"))
    sent = delivered.select("seq", "receiver", F.col("content_before").alias("content"))
    wanted = bans.select("ban_fold").distinct()
    pieces = folded_pieces(sent, ("receiver",)).join(wanted, F.col("word") == F.col("ban_fold"), "left_semi")
    counts = _in_force(pieces, rules, "left_anti").groupBy(F.col("word").alias("hit")).agg(
        F.count("*").alias("masks"), F.countDistinct("seq").alias("messages"), F.countDistinct("receiver").alias("receivers")
    )
    found = bans.join(counts, F.col("ban_fold") == F.col("hit"), "left")
    return found.select("batch_id", "word", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("masks", "messages", "receivers")))


def preview_word_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each requested ban would newly mask, before an admin publishes it."""
    changes = word_rule_changes(tables.read_table(spark, tables_dir, "word_requests"))
    return preview_bans(_delivered(spark, tables_dir), mask_rules(tables.word_updates(spark, tables_dir)), changes)
