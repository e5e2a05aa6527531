"""Admin and sender jobs: turn requests into log records.

- block requests become one block-list record per owner (self-blocks left
  out) appended to the block-list log;
- word requests become change batches (bans first, then lifts that are not
  among the bans) appended to the word-rule log;
- outgoing drafts are published as message records, each sender limited to
  its quota of earliest drafts.

New rules get ``seq`` values above those of all logs, messages included, without
a global sort: block-list records take the maximum plus a per-partition unique
id; word-rule records take the maximum plus their batch's offset (a running
sum over one row per batch) plus their position within the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.operators.ordering import with_running
from mutegate.session import materialize, work_dir
from mutegate.sources import tables
from mutegate.sources.sinks import append_log, append_once


def _append(records: DataFrame, out_log: str, run: str | None) -> DataFrame:
    """Append to a log: once if the run has a name, else at every call."""
    if run is not None:
        return append_once(records, out_log, run)
    append_log(records, out_log)
    return records


def latest_seq(*logs: DataFrame) -> int:
    """The largest ``seq`` of all ``logs``, 0 when they are empty. Rules that
    are published above it govern only messages that arrive later."""
    found = [log.agg(F.max("seq")).first()[0] for log in logs]
    return max((int(v) for v in found if v is not None), default=0)


def _latest_of_tables(spark: SparkSession, tables_dir: str) -> int:
    read = (tables.messages, tables.block_updates, tables.word_updates)
    return latest_seq(*(log(spark, tables_dir) for log in read))


# --- block lists -------------------------------------------------------------------


def block_list_records(requests: DataFrame) -> DataFrame:
    """One record per exact owner: ``key = user_name = owner`` and the
    distinct exact targets (self-blocks and nulls dropped) sorted by code
    point; an empty list when nothing remains."""
    r = requests.where(F.col("owner").isNotNull())
    keep = F.col("target").isNotNull() & (fold("target") != fold("owner"))
    return r.groupBy("owner").agg(
        F.sort_array(F.collect_set(F.when(keep, F.col("target")))).alias("blocked_users")
    ).select(F.col("owner").alias("key"), F.col("owner").alias("user_name"), "blocked_users")


def publish_block_updates_job(spark: SparkSession, requests: DataFrame, after: int, out_log: str, run: str | None = None) -> DataFrame:
    """Append the block-list records to ``out_log`` with new seqs above
    ``after``, and return them without what the log held before. With a ``run``
    name, a repeated job appends them once."""
    # Unique and assigned per partition without a sort, so written once first.
    seq = F.lit(after + 1) + F.monotonically_increasing_id()
    recs = block_list_records(requests).withColumn("seq", seq).withColumn("sent_at", F.current_timestamp())
    recs = materialize(recs.select(*tables.BLOCK_UPDATES.names), "new_block_updates")
    return _append(recs, out_log, run)


def publish_block_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the block requests into block-list records appended to a block-list log."""
    out = publish_block_updates_job(
        spark,
        tables.read_table(spark, tables_dir, "block_requests"),
        _latest_of_tables(spark, tables_dir),
        work_dir(spark, "block_log"),
    )
    return out.select("key", "user_name", "blocked_users")


# --- word rules ------------------------------------------------------------------------


def word_rule_changes(requests: DataFrame) -> DataFrame:
    """Per batch: the distinct banned words, then the distinct lifted words
    that do not fold to a ban of the same batch; ``pos`` orders them, bans
    first, each group by the word's first request."""
    r = requests.where(F.col("word").isNotNull())
    firsts = r.groupBy("batch_id", "word", "ban").agg(F.min("request_id").alias("first_request"))
    bans = firsts.where("ban")
    ban_folds = bans.select("batch_id", fold("word").alias("ban_fold")).distinct()
    lifts = firsts.where(~F.col("ban")).join(
        ban_folds,
        (firsts["batch_id"] == ban_folds["batch_id"]) & (fold(firsts["word"]) == F.col("ban_fold")),
        "left_anti",
    )
    # Positions are running counts within a batch (two-level, so a batch of
    # millions of requests is spread over tasks): bans first, lifts after
    # the batch's number of bans, each ordered by the word's first request.
    one = F.lit(1).cast("long")
    ban_pos = with_running(bans.withColumn("one", one), ["batch_id"], ["first_request"], "one", "sum", "rank", True)
    lift_pos = with_running(lifts.withColumn("one", one), ["batch_id"], ["first_request"], "one", "sum", "rank", True)
    n_bans = bans.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_bans"))
    lift_pos = lift_pos.join(n_bans, "batch_id", "left").withColumn(
        "rank", F.col("rank") + F.coalesce("n_bans", F.lit(0))
    )
    cols = ["batch_id", "word", F.col("ban").alias("banned"), (F.col("rank") - 1).cast("int").alias("pos")]
    return ban_pos.select(*cols).unionByName(lift_pos.select(*cols))


def word_rule_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change batches from the word requests: bans first, then lifts that are not among the bans."""
    return word_rule_changes(tables.read_table(spark, tables_dir, "word_requests"))


def numbered_changes(changes: DataFrame, base: int) -> DataFrame:
    """Give each change a seq above ``base``, increasing in (batch_id, pos).

    Batch sizes are counted per batch (one row per batch), their running
    sum (a two-level scan) gives each batch an offset, and ``pos`` numbers
    within a batch.
    """
    sizes = changes.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = with_running(sizes, [], ["batch_id"], "n", "sum", "before", False).select("batch_id", "before")
    return changes.join(offsets, "batch_id").select(
        "batch_id",
        "word",
        "banned",
        (F.lit(base) + F.coalesce("before", F.lit(0)) + F.col("pos") + 1).cast("long").alias("seq"),
    )


def publish_word_updates_job(spark: SparkSession, requests: DataFrame, after: int, out_log: str, run: str | None = None) -> DataFrame:
    """Append the change batches to ``out_log`` as word-rule records with new
    seqs above ``after``. Returned are only these records, with ``batch_id``.
    With a ``run`` name, a repeated job appends them once."""
    recs = numbered_changes(word_rule_changes(requests), after).withColumn("sent_at", F.current_timestamp())
    recs = materialize(recs, "new_word_updates")
    if run is not None:  # with batch_id, which readers of the log leave out
        return append_once(recs, out_log, run)
    append_log(recs.select(*tables.WORD_UPDATES.names), out_log)
    return recs


def publish_word_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the change batches to a word-rule log with seqs above all logs."""
    out = publish_word_updates_job(
        spark,
        tables.read_table(spark, tables_dir, "word_requests"),
        _latest_of_tables(spark, tables_dir),
        work_dir(spark, "word_log"),
    )
    return out.select("batch_id", "word", "banned", "seq")


# --- sender quotas ------------------------------------------------------------------------


def within_quota(drafts: DataFrame, limits: DataFrame) -> DataFrame:
    """Drafts among their sender's ``max_messages`` earliest.

    The largest quota is read first (one number) so the rank filter has a
    literal bound: Spark then applies it as a window group limit on the map
    side, and a sender with millions of drafts ships at most that many rows
    per partition to the shuffle. The exact per-sender quota is applied to
    the survivors after the join to the limits table.
    """
    lim = limits.where(F.col("max_messages").isNotNull() & (F.col("max_messages") > 0))
    top = lim.agg(F.max("max_messages")).first()[0]
    if top is None:
        return drafts.limit(0).withColumn("max_messages", F.lit(None).cast("int"))
    w = Window.partitionBy("sender").orderBy("seq")
    ranked = (
        drafts.where(F.col("sender").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(int(top)))
    )
    return ranked.join(lim, "sender").where(F.col("rank") <= F.col("max_messages")).drop("rank")


def published_messages(drafts: DataFrame, limits: DataFrame) -> DataFrame:
    """Records for the drafts within quota: keyed by receiver, ``blocked`` false."""
    r = within_quota(drafts, limits)
    return r.select(
        "seq",
        F.col("receiver").alias("key"),
        "sender",
        "receiver",
        "content",
        F.lit(False).alias("blocked"),
    )


def publish_messages_job(spark: SparkSession, drafts: DataFrame, limits: DataFrame, out_log: str, run: str | None = None) -> DataFrame:
    """Append the drafts within quota to the message log at ``out_log`` and
    return them, without what the log held before. With a ``run`` name, a
    repeated job appends them once."""
    return _append(published_messages(drafts, limits), out_log, run)


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each sender's earliest drafts within its quota as message records."""
    return publish_messages_job(
        spark,
        tables.messages(spark, tables_dir),
        tables.read_table(spark, tables_dir, "sender_limits"),
        work_dir(spark, "message_log"),
    )


def quota_usage(drafts: DataFrame, limits: DataFrame) -> DataFrame:
    """Per sender: drafts, quota, how many the quota lets through, how many
    it cuts. Counts are aggregated per sender before the join."""
    counts = drafts.where(F.col("sender").isNotNull()).groupBy("sender").agg(F.count(F.lit(1)).alias("drafts"))
    j = counts.join(limits.select("sender", F.col("max_messages").alias("quota")), "sender", "left")
    kept = F.when(F.col("quota").isNull(), F.lit(0)).otherwise(F.least(F.col("drafts"), F.col("quota").cast("long")))
    return j.select(
        "sender",
        "drafts",
        "quota",
        kept.cast("long").alias("kept"),
        (F.col("drafts") - kept).cast("long").alias("dropped"),
    )


def sender_quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: drafts, quota, and how many the quota keeps and cuts."""
    return quota_usage(tables.messages(spark, tables_dir), tables.read_table(spark, tables_dir, "sender_limits"))
