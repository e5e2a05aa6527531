"""Fixed schemas and readers for the moderation service's tables.

Every log is read with an explicit schema: no inference, no surprises when a
file lacks a column, and Catalyst can prune columns and push filters into the
Parquet scan. ``seq`` is arrival order and is comparable across the message
log and the two rule logs: a rule applies to a message when
``rule.seq < message.seq``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("blocked", T.BooleanType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

BLOCK_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("blocked_users", T.ArrayType(T.StringType())),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

WORD_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("banned", T.BooleanType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

SENDER_LIMITS = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("max_messages", T.IntegerType()),
    ]
)

CORPUS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

WIRE_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

WORD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("ban", T.BooleanType()),
    ]
)

BLOCK_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "chat_messages": MESSAGES,
    "block_updates": BLOCK_UPDATES,
    "word_updates": WORD_UPDATES,
    "sender_limits": SENDER_LIMITS,
    "corpus": CORPUS,
    "wire_records": WIRE_RECORDS,
    "word_requests": WORD_REQUESTS,
    "block_requests": BLOCK_REQUESTS,
}

# Topic names of the raw message log.
TOPIC_MESSAGES = "new_messages"
TOPIC_BLOCK_UPDATES = "user_info"
TOPIC_WORD_UPDATES = "cenz_words"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``name.parquet`` (a file or
    a directory of part files)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the service's tables from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_log(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a log in any Spark batch format (parquet, json, orc, ...) with the
    fixed schema of ``name``."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_messages")


def block_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "block_updates")


def word_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_updates")
