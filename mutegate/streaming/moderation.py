"""Moderation as a Structured Streaming job.

Each micro-batch of the tagged event stream is handled in ``foreachBatch``:

1. the batch's rule rows are compacted (block edges, first ban per folded
   word) and written as partition ``batch_id`` of the durable rule state;
2. the rules in force are read back from the state (every partition up to
   this batch; a left-semi join makes repeated edges harmless);
3. the batch's messages are moderated by the same batch plan as the batch
   jobs (as of arrival, so a rule counts only when its ``seq`` is smaller);
4. the routed rows are written as partition ``batch_id`` of the sinks
   (``route=blocked``, ``route=delivered`` or ``unblocked``, and
   ``route=invalid`` as the quarantine), plus a row of counters.

Messages are moderated while they are written and never cached; what a batch
counts, and the blocks it adds by itself, are read from the rows it wrote.

Every write replaces its ``batch_id`` partition (dynamic overwrite), so a
batch replayed after a failure rewrites the same rows instead of appending
them twice, and the state it reads is exactly the state before the stop.

Every ``compact_every`` batches the rule deltas are folded into a snapshot
``upto=<n>`` (edges keep their first ``since``, words their first ban), and
later batches read that snapshot plus the deltas after it, so the state a
batch reads does not grow with the number of batches.
``stage`` runs the whole pipeline (``full``), the block stage alone
(``block``), or the mask stage alone over unblocked messages (``mask``).

With ``lift=True`` lifted bans are honoured. Batches arrive in ``seq``
order, so rules of earlier batches matter to a batch's messages only through
the latest flag of each exact word: that table is the durable word state,
and the batch's own word rows are applied on top of it in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mutegate.functions.casefold import fold
from mutegate.functions.text import DEFAULT_MASK
from mutegate.operators.blocking import AS_OF, block_edges
from mutegate.operators.words import latest_word_flags, mask_rules
from mutegate.plans.feedback import auto_block_records
from mutegate.plans.moderate import ROUTE_BLOCKED, ROUTE_DELIVERED, ROUTE_INVALID, moderate_routed
from mutegate.plans.stages import ROUTE_UNBLOCKED, block_stage, mask_stage
from mutegate.sources.sinks import list_versions, path_exists, read_batches, write_batch
from mutegate.streaming.events import KIND_MESSAGE, MESSAGE_FIELDS, block_updates_of, messages_of, word_updates_of

STAGES = ("full", "block", "mask")
ROUTES = (ROUTE_BLOCKED, ROUTE_DELIVERED, ROUTE_UNBLOCKED, ROUTE_INVALID)


def _first_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("key", "blocked").agg(F.min("since").alias("since"))

EDGE_STATE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("blocked", T.StringType()),
        T.StructField("since", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
FLAG_STATE = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("banned", T.BooleanType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
WORD_STATE = T.StructType(
    [
        T.StructField("word_fold", T.StringType()),
        T.StructField("lo", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
COUNTERS = T.StructType(
    [
        T.StructField("expected", T.LongType()),
        T.StructField("blocked", T.LongType()),
        T.StructField("processed", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


FEEDBACK_RECORDS = T.StructType(
    [
        T.StructField("source_seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("blocked_users", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
)


def sink_schema() -> T.StructType:
    """Schema of the routed sink rows (``route`` and ``batch_id`` included)."""
    fields = [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("blocked", T.BooleanType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
    return T.StructType(fields)


class ModerationStream:
    """``foreachBatch`` handler keeping rule state under ``state_dir`` and
    writing sinks under ``out_dir``."""

    def __init__(
        self,
        state_dir: str,
        out_dir: str,
        stage: str = "full",
        mask: str = DEFAULT_MASK,
        auto_block: bool = False,
        compact_every: int = 16,
        lift: bool = False,
    ):
        if stage not in STAGES:
            raise ValueError(f"stage must be one of {STAGES}")
        self.state_dir = state_dir
        self.out_dir = out_dir
        self.stage = stage
        self.mask = mask
        self.auto_block = auto_block
        self.compact_every = compact_every
        self.lift = lift

    # -- state ---------------------------------------------------------------

    def _edges_path(self) -> str:
        return f"{self.state_dir}/block_edges"

    def _feedback_path(self) -> str:
        return f"{self.state_dir}/feedback_edges"

    def _words_path(self) -> str:
        return f"{self.state_dir}/word_rules"

    def _flags_path(self) -> str:
        return f"{self.state_dir}/word_flags"

    def store_rules(self, events: DataFrame, batch_id: int) -> None:
        if self.stage in ("full", "block"):
            write_batch(block_edges(block_updates_of(events)), self._edges_path(), batch_id)
        if self.stage in ("full", "mask") and self.lift:
            write_batch(latest_word_flags(word_updates_of(events)), self._flags_path(), batch_id)
        elif self.stage in ("full", "mask"):
            bans = word_updates_of(events).where(
                F.col("banned") & F.col("word").isNotNull() & (F.col("word") != "") & ~F.col("word").contains(" ")
            )
            delta = bans.groupBy(fold("word").alias("word_fold")).agg(F.min("seq").alias("lo"))
            write_batch(delta, self._words_path(), batch_id)

    def _state(self, spark: SparkSession, path: str, schema: T.StructType, compact, upto: int) -> DataFrame:
        """Rule state as of batch ``upto``: the latest snapshot taken before it
        plus the deltas after the snapshot. Takes a new snapshot first (with
        ``compact``, which folds deltas into one row per key) when ``upto``
        is a compaction point."""
        snaps = [n for n in list_versions(spark, path + "_compact", "upto=") if n < upto]
        last = max(snaps) if snaps else -1
        if upto > 0 and upto % self.compact_every == 0 and last < upto - 1:
            folded = self._read_state(spark, path, schema, last, upto - 1)
            compact(folded).write.mode("overwrite").parquet(f"{path}_compact/upto={upto - 1}")
            last = upto - 1
        return self._read_state(spark, path, schema, last, upto)

    def _read_state(self, spark: SparkSession, path: str, schema: T.StructType, snap: int, upto: int) -> DataFrame:
        cols = [f.name for f in schema.fields if f.name != "batch_id"]
        deltas = read_batches(spark, path, schema, upto=upto).where(F.col("batch_id") > snap).select(*cols)
        if snap < 0:
            return deltas
        base = spark.read.schema(T.StructType([f for f in schema.fields if f.name != "batch_id"]))
        return base.parquet(f"{path}_compact/upto={snap}").select(*cols).unionByName(deltas)

    def edges(self, spark: SparkSession, batch_id: int) -> DataFrame:
        e = self._state(spark, self._edges_path(), EDGE_STATE, _first_edges, batch_id)
        if self.auto_block:
            fb = self._state(spark, self._feedback_path(), EDGE_STATE, _first_edges, batch_id - 1)
            e = e.unionByName(fb)
        return e.select("key", "blocked", "since")

    def rules(self, spark: SparkSession, batch_id: int, events: DataFrame | None = None) -> DataFrame:
        if self.lift:
            before = self._state(spark, self._flags_path(), FLAG_STATE, latest_word_flags, batch_id - 1)
            rows = before.select("seq", "word", "banned")
            if events is not None:
                rows = rows.unionByName(word_updates_of(events))
            return mask_rules(rows, AS_OF, lift=True)
        w = self._state(
            spark,
            self._words_path(),
            WORD_STATE,
            lambda d: d.groupBy("word_fold").agg(F.min("lo").alias("lo")),
            batch_id,
        )
        return w.select("word_fold", "lo", F.lit(None).cast("long").alias("hi"))

    # -- per batch -------------------------------------------------------------

    def route(self, spark: SparkSession, events: DataFrame, batch_id: int, updates: DataFrame | None = None) -> DataFrame:
        """The messages of ``events`` with their verdict. ``updates`` may give its
        rule rows apart, which saves reading all messages for them."""
        msgs = messages_of(events)
        updates = events if updates is None else updates
        if self.stage == "full":
            routed = moderate_routed(
                msgs, edges=self.edges(spark, batch_id), rules=self.rules(spark, batch_id, updates), mask=self.mask
            )
        elif self.stage == "block":
            routed = block_stage(msgs, edges=self.edges(spark, batch_id))
        else:
            routed = mask_stage(msgs, rules=self.rules(spark, batch_id, updates), mask=self.mask)
        return routed

    def written(self, spark: SparkSession, batch_id: int, routes: tuple[str, ...] = ROUTES) -> DataFrame:
        """The sink rows of one batch, without a look at other batches."""
        base = self.out_dir + "/sinks"
        paths = [p for p in (f"{base}/route={r}/batch_id={batch_id}" for r in routes) if path_exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], sink_schema())
        return spark.read.schema(sink_schema()).option("basePath", base).parquet(*paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.where(F.col("kind") != KIND_MESSAGE).persist()
        try:
            self.store_rules(updates, batch_id)
            routed = self.route(spark, batch, batch_id, updates)
            sink = routed.select(*MESSAGE_FIELDS, "reason", "route").withColumn("batch_id", F.lit(batch_id).cast("long"))
            (
                sink.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("route", "batch_id")
                .parquet(self.out_dir + "/sinks")
            )
        finally:
            updates.unpersist()
        keyed = F.col("key").isNotNull()
        counters = self.written(spark, batch_id).agg(
            F.count(F.lit(1)).cast("long").alias("expected"),
            F.count_if(keyed & (F.col("route") == ROUTE_BLOCKED)).cast("long").alias("blocked"),
            F.count_if(keyed & (F.col("route") == ROUTE_DELIVERED)).cast("long").alias("processed"),
        )
        write_batch(counters, self.out_dir + "/counters", batch_id)
        if self.auto_block and self.stage == "full":
            recs = auto_block_records(self.written(spark, batch_id, (ROUTE_DELIVERED,)))
            write_batch(recs, self.out_dir + "/feedback_records", batch_id)
            recs = read_feedback_records(spark, self.out_dir, batch_id)
            fb = block_edges(recs.select(F.col("source_seq").alias("seq"), "key", "user_name", "blocked_users"))
            write_batch(fb, self._feedback_path(), batch_id)


def start(
    events: DataFrame,
    handler: ModerationStream,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what is present and stops."""
    w = events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_sink(spark: SparkSession, out_dir: str, route: str) -> DataFrame:
    """One sink of a moderation stream (``blocked``, ``delivered``,
    ``unblocked`` or ``invalid``) as a batch DataFrame."""
    df = spark.read.schema(sink_schema()).parquet(out_dir + "/sinks")
    return df.where(F.col("route") == route)


def read_feedback_records(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """Block-list records the feedback generated, over all micro-batches or in one."""
    records = read_batches(spark, out_dir + "/feedback_records", FEEDBACK_RECORDS)
    return (records if batch_id is None else records.where(F.col("batch_id") == batch_id)).drop("batch_id")


def read_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The completion counters summed over all micro-batches so far."""
    c = read_batches(spark, out_dir + "/counters", COUNTERS)
    agg = c.agg(
        F.coalesce(F.sum("expected"), F.lit(0)).cast("long").alias("expected"),
        F.coalesce(F.sum("blocked"), F.lit(0)).cast("long").alias("blocked"),
        F.coalesce(F.sum("processed"), F.lit(0)).cast("long").alias("processed"),
    )
    remaining = F.col("expected") - F.col("blocked") - F.col("processed")
    return agg.select("expected", "blocked", "processed", remaining.alias("remaining"), (remaining == 0).alias("done"))
