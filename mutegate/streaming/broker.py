"""Moderation as a service on the broker's own records.

Records come as a stream of ``topic, log_partition, log_offset, ts, key,
value``. Each partition arrives in offset order, but different partitions in any
order to each other, so a rule may be read after messages that were sent later.
A message therefore waits until every rule partition has been read beyond the
message's time. Within a partition, times fall back by at most ``delay``.

Per micro-batch, under ``state_dir``:

- the batch's rules join the durable rule state;
- ``progress`` takes the latest time read in each rule partition; the earliest of
  these, less the delay, is the time up to which all rules are known;
- messages up to that time are moderated, and later ones written to ``held``,
  from where the batch that reaches their time takes them.

When the input is drained, :meth:`BrokerStream.finish` releases what still waits.
Every write replaces the part of its own step, so a repeated batch or an
interrupted run emits no message twice, and no row is revised.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mutegate.operators import wire
from mutegate.plans.broker import (
    DEFAULT_TYPE, POSITION, QUARANTINE_COLUMNS, invalid_records, outgoing_records, rule_position, with_position,
)
from mutegate.plans.moderate import moderate_routed
from mutegate.sources.sinks import list_versions, read_batches, write_batch
from mutegate.sources.tables import TOPIC_BLOCK_UPDATES, TOPIC_WORD_UPDATES, WIRE_RECORDS
from mutegate.streaming.events import tag_events
from mutegate.streaming.moderation import ModerationStream, start

PROGRESS = "topic STRING, log_partition INT, latest BIGINT, batch_id BIGINT"
HELD = f"seq {POSITION}, key STRING, sender STRING, receiver STRING, content STRING, blocked BOOLEAN, batch_id BIGINT"
OUTGOING = """log_partition INT, log_offset BIGINT, topic STRING, key BINARY, value BINARY,
    headers ARRAY<STRUCT<key: STRING, value: BINARY>>, batch_id BIGINT"""


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records from files that land in ``path``. For a broker's source use
    :func:`mutegate.plans.broker.from_broker`."""
    reader = spark.readStream.schema(StructType([f for f in WIRE_RECORDS if f.name != "seq"]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _micros(seq: str = "seq") -> Column:
    return F.unix_micros(F.col(f"{seq}.ts"))


class BrokerStream:
    """``foreachBatch`` handler for raw records of all three topics.

    ``partitions`` says how many partitions each rule topic has. While one of
    them has not been read yet, all messages wait."""

    def __init__(
        self,
        state_dir: str,
        out_dir: str,
        partitions: dict[str, int],
        delay: timedelta = timedelta(minutes=1),
        type_name: str = DEFAULT_TYPE,
    ):
        self.state_dir = state_dir
        self.out_dir = out_dir
        self.partitions = sum(partitions.values())
        self.delay = delay // timedelta(microseconds=1)
        self.type_name = type_name
        self.rules = ModerationStream(f"{state_dir}/rules", out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = wire.parse_records(with_position(batch)).persist()
        try:
            write_batch(wire.rejects_of(parsed).select(*QUARANTINE_COLUMNS), f"{self.out_dir}/undecodable", batch_id)
            blocks, words = (
                rules.withColumn("seq", _micros()) for rules in (wire.block_updates_of(parsed), wire.word_updates_of(parsed))
            )
            self.rules.store_rules(tag_events(None, blocks, words), batch_id)
            self._store_progress(batch, batch_id)

            known = self._known_until(spark, batch_id)
            messages = wire.messages_of(parsed)
            write_batch(messages.where(_micros() > known), f"{self.state_dir}/held", batch_id)
            waited = self._held(spark, batch_id - 1, self._finished_before(spark, batch_id))
            waited = waited.where((_micros() > self._known_until(spark, batch_id - 1)) & (_micros() <= known))
            self._publish(messages.where(_micros() <= known).unionByName(waited), batch_id, 2 * batch_id)
        finally:
            parsed.unpersist()

    def _store_progress(self, batch: DataFrame, batch_id: int) -> None:
        """The latest time of each rule partition, over all batches so far."""
        rules = batch.where(F.col("topic").isin(TOPIC_BLOCK_UPDATES, TOPIC_WORD_UPDATES))
        seen = rules.select("topic", "log_partition", F.unix_micros("ts").alias("latest"))
        seen = seen.unionByName(self._progress(batch.sparkSession, batch_id - 1))
        seen = seen.groupBy("topic", "log_partition").agg(F.max("latest").alias("latest"))
        write_batch(seen, f"{self.state_dir}/progress", batch_id)

    def _progress(self, spark: SparkSession, batch_id: int) -> DataFrame:
        seen = read_batches(spark, f"{self.state_dir}/progress", PROGRESS)
        return seen.where(F.col("batch_id") == batch_id).drop("batch_id")

    def _known_until(self, spark: SparkSession, batch_id: int) -> int:
        """The time, in microseconds, up to which all rules were read by then."""
        seen = self._progress(spark, batch_id).agg(F.count("*").alias("n"), F.min("latest").alias("least")).first()
        return seen["least"] - self.delay if seen["n"] and seen["n"] >= self.partitions else -(2**63)

    def _held(self, spark: SparkSession, upto: int, after: int) -> DataFrame:
        held = read_batches(spark, f"{self.state_dir}/held", HELD, upto)
        return held.where(F.col("batch_id") > after).drop("batch_id")

    def _publish(self, messages: DataFrame, batch_id: int, step: int) -> None:
        spark = messages.sparkSession
        edges = self.rules.edges(spark, batch_id).withColumn("since", rule_position(F.timestamp_micros("since")))
        words = self.rules.rules(spark, batch_id).select(
            "word_fold", rule_position(F.timestamp_micros("lo")).alias("lo"), F.lit(None).cast(POSITION).alias("hi")
        )
        routed = moderate_routed(messages, edges=edges, rules=words).persist()
        try:
            write_batch(invalid_records(routed), f"{self.out_dir}/invalid", step)
            write_batch(outgoing_records(routed, self.type_name), f"{self.out_dir}/outgoing", step)
        finally:
            routed.unpersist()

    # -- the end of a run ------------------------------------------------------

    def _finished_before(self, spark: SparkSession, batch_id: int) -> int:
        """The last batch before this one after which a run ended."""
        return max((n for n in list_versions(spark, f"{self.state_dir}/ending", "upto=") if n < batch_id), default=-1)

    def _release(self, spark: SparkSession, last: int) -> None:
        rest = self._held(spark, last, self._finished_before(spark, last))
        rest = rest.where(_micros() > self._known_until(spark, last))
        self._publish(rest, last, 2 * last + 1)
        spark.range(1).write.mode("overwrite").parquet(f"{self.state_dir}/ended/upto={last}")

    def resume(self, spark: SparkSession) -> None:
        """Complete the end of an earlier run that was interrupted in it."""
        ended = list_versions(spark, f"{self.state_dir}/ended", "upto=")
        for last in list_versions(spark, f"{self.state_dir}/ending", "upto="):
            if last not in ended:
                self._release(spark, last)

    def finish(self, spark: SparkSession) -> None:
        """Moderate the messages that still wait, by the rules read so far. The
        intention is written first: from then on no other batch takes them."""
        last = read_batches(spark, f"{self.state_dir}/progress", PROGRESS).agg(F.max("batch_id")).first()[0]
        if last is not None and last not in list_versions(spark, f"{self.state_dir}/ended", "upto="):
            spark.range(1).write.mode("overwrite").parquet(f"{self.state_dir}/ending/upto={last}")
            self._release(spark, last)

    # -- results ---------------------------------------------------------------

    def outgoing(self, spark: SparkSession) -> DataFrame:
        """All records published so far."""
        return read_batches(spark, f"{self.out_dir}/outgoing", OUTGOING).drop("batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """All undecodable records and invalid messages so far."""
        schema = "topic STRING, log_partition INT, log_offset BIGINT, reason STRING, value BINARY, batch_id BIGINT"
        records, messages = (read_batches(spark, f"{self.out_dir}/{t}", schema) for t in ("undecodable", "invalid"))
        return records.unionByName(messages).drop("batch_id")


def drain(records: DataFrame, stream: BrokerStream, checkpoint_dir: str) -> None:
    """Process all records that are present at start, then stop."""
    spark = records.sparkSession
    stream.resume(spark)
    start(records, stream, checkpoint_dir).awaitTermination()
    stream.finish(spark)
