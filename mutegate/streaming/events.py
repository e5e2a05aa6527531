"""The tagged event stream: messages and both rule logs as one stream.

Spark has no stream-to-changing-table join, and the word set is global
while block lists are per receiver. The three logs therefore travel as one
stream of tagged rows in arrival order; each micro-batch stores its rule
rows first and then decides its messages, so a rule that arrives no later
than the batch of a message it governs is always seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KIND_MESSAGE = "message"
KIND_BLOCK = "block"
KIND_WORD = "word"

EVENTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("blocked", T.BooleanType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("blocked_users", T.ArrayType(T.StringType())),
        T.StructField("word", T.StringType()),
        T.StructField("banned", T.BooleanType()),
    ]
)

MESSAGE_FIELDS = ["seq", "key", "sender", "receiver", "content", "blocked", "sent_at"]
BLOCK_FIELDS = ["seq", "key", "user_name", "blocked_users"]
WORD_FIELDS = ["seq", "word", "banned"]


def _tagged(df: DataFrame | None, kind: str) -> DataFrame | None:
    if df is None:
        return None
    cols = []
    for f in EVENTS.fields:
        if f.name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def tag_events(
    messages: DataFrame | None = None,
    block_updates: DataFrame | None = None,
    word_updates: DataFrame | None = None,
) -> DataFrame:
    """Union the logs into the tagged event layout (absent logs are skipped)."""
    parts = [p for p in (_tagged(messages, KIND_MESSAGE), _tagged(block_updates, KIND_BLOCK), _tagged(word_updates, KIND_WORD)) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def messages_of(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == KIND_MESSAGE).select(*MESSAGE_FIELDS)


def block_updates_of(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == KIND_BLOCK).select(*BLOCK_FIELDS)


def word_updates_of(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == KIND_WORD).select(*WORD_FIELDS)


def read_events(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of tagged events from files landing in ``path``
    (any file format; use ``format("kafka")`` plus a decode step for a
    broker)."""
    reader = spark.readStream.schema(EVENTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)
