"""The receiver side as a stream: read the delivered sink from its earliest
record and report each message.

The delivered sink of a moderation stream is a folder of Parquet files, one
``batch_id`` partition per moderation micro-batch; a file stream over it
starts from the earliest file. Each inbox micro-batch is written as its own
partition (replays overwrite it), and readers drop copies by ``seq``, which
a replayed moderation batch can leave when it rewrites its files. Copies are
looked for by ``seq`` alone, so that without any no message body moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutegate.plans.jobs import inbox
from mutegate.sources.sinks import read_batches, write_batch

DELIVERED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("blocked", T.BooleanType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
INBOX = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_delivered_stream(spark: SparkSession, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered sink of a moderation stream, as a stream from its start."""
    reader = spark.readStream.schema(DELIVERED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(out_dir + "/sinks/route=delivered")


def without_copies(messages: DataFrame) -> DataFrame:
    """One row per ``seq``. Only messages that have copies are compared."""
    copied = messages.groupBy(F.col("seq").alias("_copied")).count().where(F.col("count") > 1).select("_copied")
    if copied.isEmpty():
        return messages
    same = F.col("seq").eqNullSafe(F.col("_copied"))
    once = messages.join(copied, same, "left_anti")
    return once.unionByName(messages.join(copied, same, "left_semi").dropDuplicates(["seq"]))


class InboxStream:
    """``foreachBatch`` handler appending delivered messages to the inbox."""

    def __init__(self, inbox_dir: str):
        self.inbox_dir = inbox_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(without_copies(inbox(batch)), self.inbox_dir, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return without_copies(read_batches(spark, self.inbox_dir, INBOX).drop("batch_id"))
