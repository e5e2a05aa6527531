"""Automatic block feedback (off by default).

A delivered message whose content, as the receiver sees it, holds more than
two ``***`` pieces makes its receiver block its sender. ``auto_block_records``
lists those messages as block-list records for a later run.
``moderate_with_auto_block`` puts the feedback in force within the run:
each such message acts as a block rule from its own ``seq`` on.

That is a sequential definition (a message blocked by feedback adds no rule)
but it only couples messages of the same (receiver, folded sender) pair and
the rare ones whose key differs from their receiver. It is solved as a
fixpoint over the small table of *candidates* (qualifying messages that the
logged rules deliver): the earliest unblocked candidate of each pair creates
the rule, candidates are re-checked against the rules, and so on until the
rule table stops changing. Each round only joins two small tables, and its
result is written to the shared folder to keep the lineage short. The
fixpoint is unique, and it is reached after as many rounds as the longest
chain of rules that depend on earlier rules of other pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.functions.text import DEFAULT_MASK, count_pieces
from mutegate.plans.jobs import MESSAGE_COLUMNS
from mutegate.plans.moderate import (
    REASON_NULL_CONTENT, ROUTE_BLOCKED, ROUTE_DELIVERED, ROUTE_INVALID, moderate_routed,
)
from mutegate.session import materialize, work_dir
from mutegate.sources import tables
from mutegate.sources.sinks import append_log

THRESHOLD = 2


def _qualifies(content_col: str = "content") -> F.Column:
    return (count_pieces(content_col, DEFAULT_MASK) > THRESHOLD) & F.col("receiver").isNotNull()


def auto_block_records(routed: DataFrame) -> DataFrame:
    """Block-list records from delivered messages with more than two masks:
    ``source_seq``, ``key`` and ``user_name`` (the receiver field), and a
    one-element list with the sender."""
    q = routed.where((F.col("route") == ROUTE_DELIVERED) & _qualifies())
    return q.select(
        F.col("seq").alias("source_seq"),
        F.col("receiver").alias("key"),
        F.col("receiver").alias("user_name"),
        F.array("sender").alias("blocked_users"),
    )


def auto_block_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the feedback records of a run and append them to a block-list
    log for the next run; they change nothing in this one."""
    routed = moderate_routed(
        tables.messages(spark, tables_dir),
        tables.block_updates(spark, tables_dir),
        tables.word_updates(spark, tables_dir),
    )
    path = work_dir(spark, "auto_block_log")
    append_log(auto_block_records(routed), path)
    return spark.read.parquet(path)


def _rules_from(candidates: DataFrame, rules: DataFrame | None) -> DataFrame:
    """One round: candidates not blocked by ``rules`` create the earliest
    rule of their (receiver, folded sender) pair."""
    c = candidates
    if rules is not None:
        r = rules.select(F.col("r").alias("b_key"), F.col("f").alias("b_f"), F.col("since").alias("b_since"))
        cond = (F.col("key") == F.col("b_key")) & (F.col("f") == F.col("b_f")) & (F.col("b_since") < F.col("seq"))
        c = c.join(r, cond, "left_anti")
    return c.groupBy("r", "f").agg(F.min("seq").alias("since"))


def _same(a: DataFrame, b: DataFrame) -> bool:
    d = a.join(b.withColumnRenamed("since", "since_b"), ["r", "f"], "full_outer")
    return d.where(~F.col("since").eqNullSafe(F.col("since_b"))).limit(1).count() == 0


def feedback_rules(candidates: DataFrame) -> DataFrame:
    """``r, f, since``: the block rules the feedback creates (receiver ``r``
    blocks senders folding to ``f`` after ``since``). Every round settles at
    least the earliest candidate that is still open, so the loop ends."""
    cand = materialize(candidates, "feedback_candidates")
    rules = materialize(_rules_from(cand, None), "feedback_rules")
    while True:
        nxt = materialize(_rules_from(cand, rules), "feedback_rules")
        if _same(rules, nxt):
            return nxt
        rules = nxt


def moderate_auto_routed(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the feedback to a routed frame (as of arrival, lifts ignored).

    Returns the routed frame with feedback blocks applied and the generated
    block-list records (the qualifying messages that stay delivered). A message
    without content that the feedback blocks is a valid blocked one.
    """
    candidates = routed.where((F.col("route") == ROUTE_DELIVERED) & _qualifies()).select(
        "seq", "key", F.col("receiver").alias("r"), fold("sender").alias("f"), "sender", "receiver"
    )
    rules = feedback_rules(candidates.select("seq", "key", "r", "f"))
    b = rules.select(F.col("r").alias("b_key"), F.col("f").alias("b_f"), F.col("since").alias("b_since"))
    unblocked = (F.col("route") == ROUTE_DELIVERED) | (F.col("reason") == REASON_NULL_CONTENT)
    hit = (
        routed.where(unblocked)
        .select("seq", "key", fold("sender").alias("m_f"))
        .join(b, (F.col("key") == F.col("b_key")) & (F.col("m_f") == F.col("b_f")) & (F.col("b_since") < F.col("seq")), "left_semi")
        .select("seq", F.lit(True).alias("_auto"))
    )
    out = routed.join(hit, "seq", "left")
    auto = F.coalesce(F.col("_auto"), F.lit(False))
    out = (
        out.withColumn("route", F.when(auto, F.lit(ROUTE_BLOCKED)).otherwise(F.col("route")))
        .withColumn("reason", F.when(~auto, F.col("reason")))
        .withColumn("blocked", F.col("blocked") | auto)
        .withColumn("content", F.when(auto, F.col("content_before")).otherwise(F.col("content")))
        .withColumn("masks", F.when(auto, F.lit(0)).otherwise(F.col("masks")))
        .drop("_auto")
    )
    records = (
        candidates.join(hit, "seq", "left_anti")
        .select(
            F.col("seq").alias("source_seq"),
            F.col("receiver").alias("key"),
            F.col("receiver").alias("user_name"),
            F.array("sender").alias("blocked_users"),
        )
    )
    return out, records


def moderate_with_auto_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship with the feedback in force; the generated block-list
    records are written beside the result.

    The routed frame is written to the shared folder once, so the candidate
    rounds, the records and the result all start from it instead of
    recomputing the moderation plan.
    """
    routed = materialize(
        moderate_routed(
            tables.messages(spark, tables_dir),
            tables.block_updates(spark, tables_dir),
            tables.word_updates(spark, tables_dir),
        ),
        "moderated",
    )
    out, records = moderate_auto_routed(routed)
    append_log(records, work_dir(spark, "auto_block_log"))
    return out.where(F.col("route") != ROUTE_INVALID).select(*MESSAGE_COLUMNS)
