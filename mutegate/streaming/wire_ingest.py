"""Streaming ingest from raw broker records.

Each micro-batch of raw records is decoded with the fixed per-topic schemas,
its undecodable records are written to the record quarantine, and the
decoded messages and rules go through the moderation stream handler. The
blocked and delivered rows of the batch are then written back encoded as
records, ready for a broker sink. All writes replace their ``batch_id``
partition, so replays do not duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutegate.operators import wire
from mutegate.plans.moderate import ROUTE_BLOCKED, ROUTE_DELIVERED
from mutegate.sources.sinks import write_batch
from mutegate.sources.tables import WIRE_RECORDS
from mutegate.streaming.events import tag_events
from mutegate.streaming.moderation import ModerationStream, sink_schema


def read_wire_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WIRE_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class WireIngestStream:
    """``foreachBatch`` handler: decode, quarantine, moderate, encode."""

    def __init__(self, state_dir: str, out_dir: str):
        self.out_dir = out_dir
        self.moderation = ModerationStream(state_dir, out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = wire.parse_records(batch).persist()
        try:
            write_batch(wire.rejects_of(parsed), self.out_dir + "/quarantine_records", batch_id)
            events = tag_events(wire.messages_of(parsed), wire.block_updates_of(parsed), wire.word_updates_of(parsed))
            self.moderation(events, batch_id)
        finally:
            parsed.unpersist()
        sinks = (
            spark.read.schema(sink_schema())
            .parquet(self.out_dir + "/sinks")
            .where((F.col("batch_id") == batch_id) & F.col("route").isin(ROUTE_BLOCKED, ROUTE_DELIVERED))
        )
        encoded = wire.encode_messages(sinks, "route")
        (
            encoded.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("route", "batch_id")
            .parquet(self.out_dir + "/encoded")
        )


ENCODED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("route", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
