"""Reports over moderation results and rule tables.

Every report is an aggregation keyed by what it reports on, so Spark
aggregates partially on the map side before any shuffle; hot receivers or
senders only ever reach a single task as a handful of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.functions.text import DEFAULT_MASK, count_pieces
from mutegate.operators.blocking import AS_OF, SNAPSHOT, block_edges, merge_block_lists
from mutegate.operators.masking import matched_pieces, pieces
from mutegate.operators.words import mask_rules
from mutegate.plans.moderate import ROUTE_BLOCKED, ROUTE_DELIVERED, ROUTE_INVALID, compare_modes, moderate_routed
from mutegate.sources import tables


def _routed(spark: SparkSession, tables_dir: str, timing: str = AS_OF, lift: bool = False) -> DataFrame:
    return moderate_routed(
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        tables.word_updates(spark, tables_dir),
        timing,
        lift,
    )


# --- pieces and masks -------------------------------------------------------------


def tokenize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, pos, token``: the space-delimited pieces masking compares."""
    return pieces(tables.messages(spark, tables_dir))


def masked_pieces(routed: DataFrame, word_updates: DataFrame, timing: str = AS_OF, lift: bool = False) -> DataFrame:
    """Pieces of delivered messages that moderation replaced, with sender."""
    delivered = routed.where(F.col("route") == ROUTE_DELIVERED).select(
        "seq", "sender", F.col("content_before").alias("content")
    )
    return matched_pieces(delivered, mask_rules(word_updates, timing, lift), carry=("sender",))


def match_banned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, pos, token, word``: every piece moderation masked, ``word``
    being the fold of the token."""
    routed = _routed(spark, tables_dir)
    return masked_pieces(routed, tables.word_updates(spark, tables_dir)).select("seq", "pos", "token", "word")


def count_masked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masks as the receiver sees them per delivered message, ``***`` the
    sender typed included."""
    routed = _routed(spark, tables_dir)
    return routed.where(F.col("route") == ROUTE_DELIVERED).select(
        "seq", "key", "sender", "receiver", count_pieces("content", DEFAULT_MASK).cast("int").alias("masks")
    )


def masked_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per masked word (folded): masks, distinct messages, distinct senders."""
    hits = masked_pieces(_routed(spark, tables_dir), tables.word_updates(spark, tables_dir))
    return hits.groupBy("word").agg(
        F.count(F.lit(1)).alias("masks"),
        F.countDistinct("seq").alias("messages"),
        F.countDistinct("sender").alias("senders"),
    )


# --- per receiver and per sender --------------------------------------------------


def receiver_summary(routed: DataFrame) -> DataFrame:
    """Per exact receiver key: messages, blocked, delivered, masked and masks."""
    valid = routed.where(F.col("route") != ROUTE_INVALID)
    delivered = F.col("route") == ROUTE_DELIVERED
    return valid.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("route") == ROUTE_BLOCKED).alias("blocked"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (F.col("masks") > 0)).alias("masked"),
        F.coalesce(F.sum(F.when(delivered, F.col("masks"))), F.lit(0)).cast("long").alias("masks"),
    )


def blocked_by_receiver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact receiver key: messages, blocked, delivered, masked, masks."""
    return receiver_summary(_routed(spark, tables_dir))


def top_blocked(routed: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` senders with most blocked messages. ``orderBy().limit()`` runs
    as a distributed top-k: each partition keeps its own best ``n`` and only
    those meet in one task, so ranking touches ``n`` rows per partition."""
    per_sender = (
        routed.where(F.col("route") == ROUTE_BLOCKED)
        .groupBy("sender")
        .agg(F.count(F.lit(1)).alias("blocked"), F.countDistinct("key").alias("receivers"))
    )
    top = per_sender.orderBy(F.col("blocked").desc(), F.col("sender").asc()).limit(n)
    w = Window.orderBy(F.col("blocked").desc(), F.col("sender").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sender", "blocked", "receivers")


def top_blocked_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 senders with most blocked messages, with how many keys blocked them."""
    return top_blocked(_routed(spark, tables_dir), 100)


# --- rule tables -------------------------------------------------------------------


def list_sizes(merged: DataFrame) -> DataFrame:
    """Stored size, effective size (distinct folds) and self-block flag."""
    non_null = F.filter("blocked_users", lambda u: u.isNotNull())
    folds = F.transform(non_null, lambda u: fold(u))
    return merged.select(
        "key",
        F.size("blocked_users").cast("int").alias("stored"),
        F.size(F.array_distinct(folds)).cast("int").alias("effective"),
        F.coalesce(F.array_contains(folds, fold("key")), F.lit(False)).alias("self"),
    )


def block_list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list owner: stored and effective list size, and whether it blocks itself."""
    return list_sizes(merge_block_lists(tables.block_updates(spark, tables_dir)))


def mutual(edges: DataFrame) -> DataFrame:
    """Pairs of keys that block each other, and since when both blocks hold.
    An equi-join on (fold(key), blocked) = (blocked, fold(key)) finds them."""
    a = edges.select(
        F.col("key").alias("user_a"), F.col("blocked").alias("a_blocks"), fold("key").alias("a_fold"), F.col("since").alias("a_since")
    )
    b = edges.select(
        F.col("key").alias("user_b"), F.col("blocked").alias("b_blocks"), fold("key").alias("b_fold"), F.col("since").alias("b_since")
    )
    pairs = a.join(b, (F.col("a_blocks") == F.col("b_fold")) & (F.col("b_blocks") == F.col("a_fold")))
    return pairs.where(F.col("user_a") < F.col("user_b")).select(
        "user_a", "user_b", F.greatest("a_since", "b_since").alias("since")
    )


def mutual_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users who block each other, and since when both blocks hold."""
    return mutual(block_edges(tables.block_updates(spark, tables_dir)))


# --- effect of timing and lifts --------------------------------------------------


def asof_snapshot_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages treated differently when rules count from their arrival than
    when all rules count. Both verdicts come from one scan of the messages."""
    both = compare_modes(
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        tables.word_updates(spark, tables_dir),
        (AS_OF, False),
        (SNAPSHOT, False),
    )
    valid = (F.col("first_route") != ROUTE_INVALID) & (F.col("second_route") != ROUTE_INVALID)
    differs = (F.col("first_blocked") != F.col("second_blocked")) | ~F.col("first_content").eqNullSafe(
        F.col("second_content")
    )
    return both.where(valid & differs).select(
        "seq",
        F.col("first_blocked").alias("asof_blocked"),
        F.col("second_blocked").alias("snapshot_blocked"),
        F.col("first_content").alias("asof_content"),
        F.col("second_content").alias("snapshot_content"),
    )


def lift_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered messages whose content differs once lifted bans are honoured."""
    both = compare_modes(
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        tables.word_updates(spark, tables_dir),
        (AS_OF, False),
        (AS_OF, True),
    )
    delivered = (F.col("first_route") == ROUTE_DELIVERED) & (F.col("second_route") == ROUTE_DELIVERED)
    return both.where(delivered & ~F.col("first_content").eqNullSafe(F.col("second_content"))).select(
        "seq", F.col("first_content").alias("content"), F.col("second_content").alias("lift_content")
    )


# --- data quality --------------------------------------------------------------------


def name_variants(messages: DataFrame, block_updates: DataFrame) -> DataFrame:
    """User names written in several exact spellings that fold together."""
    spellings = (
        messages.select(F.col("sender").alias("name"))
        .unionByName(messages.select(F.col("key").alias("name")))
        .unionByName(block_updates.select(F.col("key").alias("name")))
        .unionByName(block_updates.select(F.explode("blocked_users").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return (
        spellings.groupBy(fold("name").alias("name_fold"))
        .agg(F.sort_array(F.collect_list("name")).alias("spellings"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def user_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names spelled in several cases across messages and block lists."""
    return name_variants(tables.messages(spark, tables_dir), tables.block_updates(spark, tables_dir))


def bad_block_entries(block_updates: DataFrame) -> DataFrame:
    """Block-list elements that are null, blank, padded, or the owner itself;
    the first reason that applies is given. Replayed records count once."""
    rows = (
        block_updates.where(F.col("key").isNotNull() & F.col("blocked_users").isNotNull())
        .select("seq", "key", F.posexplode("blocked_users").alias("pos", "entry"))
        .dropDuplicates(["seq", "pos"])
    )
    e = F.col("entry")
    reason = (
        F.when(e.isNull(), F.lit("null"))
        .when(e.rlike(r"^\s*\z"), F.lit("blank"))
        .when(e.rlike(r"^\s|\s\z"), F.lit("padded"))
        .when(fold(e) == fold("key"), F.lit("self"))
    )
    return rows.select("seq", "key", F.col("pos").cast("int"), "entry", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def invalid_block_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank, padded and self entries of the block lists."""
    return bad_block_entries(tables.block_updates(spark, tables_dir))


def routing_mismatches(messages: DataFrame) -> DataFrame:
    """Messages whose routing key is not exactly their receiver field."""
    kind = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("receiver").isNull(), F.lit("null_receiver"))
        .when(fold("key") == fold("receiver"), F.lit("case_only"))
        .otherwise(F.lit("other"))
    )
    return messages.where(~F.col("key").eqNullSafe(F.col("receiver")) | F.col("key").isNull()).select(
        "seq", "key", "receiver", kind.alias("kind")
    )


def key_receiver_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose routing key is not exactly their receiver field."""
    return routing_mismatches(tables.messages(spark, tables_dir))


def approx_distinct_senders_by_receiver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct exact senders per routing key (a HyperLogLog
    sketch, which counts small keys exactly and stays within 5% on large ones)."""
    m = tables.messages(spark, tables_dir).where(F.col("key").isNotNull())
    return m.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("sender", 12)).cast("double").alias("senders"))
