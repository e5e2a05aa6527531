"""Moderation from broker to broker.

Records come as a message broker's source hands them out (``topic, partition,
offset, timestamp, key, value``) and go back as its sink takes them. Such
records carry no arrival number, so a rule counts for a message when its
timestamp is earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.operators import wire
from mutegate.operators.words import mask_rules
from mutegate.plans.moderate import ROUTE_BLOCKED, ROUTE_INVALID, moderate_routed
from mutegate.session import work_dir
from mutegate.sources import tables

TOPIC_BLOCKED = "blocked_messages"
TOPIC_PROCESSED = "processed_messages"

# Receivers choose the class to decode a value into by this header.
TYPE_HEADER = "__TypeId__"
DEFAULT_TYPE = "Message"

POSITION = "struct<ts: timestamp, log_partition: int, log_offset: bigint>"
AFTER_ALL = (2**31 - 1, 2**63 - 1)
QUARANTINE_COLUMNS = ["topic", "log_partition", "log_offset", "reason", "value"]


def from_broker(records: DataFrame) -> DataFrame:
    """A broker source's columns under the names of the raw log."""
    return records.select(
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ts"),
        "key",
        "value",
    )


def to_broker(outgoing: DataFrame) -> DataFrame:
    """The columns a broker sink writes."""
    return outgoing.select("topic", "key", "value", "headers")


def rule_position(ts: Column) -> Column:
    """The position of a rule: after all messages of the same time."""
    partition, offset = AFTER_ALL
    return F.struct(ts.alias("ts"), F.lit(partition).alias("p"), F.lit(offset).alias("o")).cast(POSITION)


def with_position(records: DataFrame) -> DataFrame:
    """Add ``seq``, the order in which rules and messages count: by time, and
    at equal times all messages before all rules. Among messages it is unique."""
    is_message = F.col("topic") == tables.TOPIC_MESSAGES
    own = F.struct("ts", "log_partition", "log_offset").cast(POSITION)
    return records.withColumn("seq", F.when(is_message, own).otherwise(rule_position(F.col("ts"))))


def outgoing_records(routed: DataFrame, type_name: str = DEFAULT_TYPE) -> DataFrame:
    """The valid rows of a routed frame as records to publish, with the
    position of the message they stand for."""
    topic = F.when(F.col("route") == ROUTE_BLOCKED, TOPIC_BLOCKED).otherwise(TOPIC_PROCESSED)
    header = F.struct(F.lit(TYPE_HEADER).alias("key"), F.encode(F.lit(type_name), "UTF-8").alias("value"))
    valid = routed.where(F.col("route") != ROUTE_INVALID).withColumn("raw_key", F.col("key").cast("binary"))
    return wire.encode_messages(valid, "route", "raw_key").select(
        "seq.log_partition",
        "seq.log_offset",
        topic.alias("topic"),
        F.col("raw_key").alias("key"),
        "value",
        F.array(header).alias("headers"),
    )


def invalid_records(routed: DataFrame) -> DataFrame:
    """The invalid messages of a routed frame as quarantine rows."""
    return routed.where(F.col("route") == ROUTE_INVALID).select(
        F.lit(tables.TOPIC_MESSAGES).alias("topic"),
        "seq.log_partition",
        "seq.log_offset",
        "reason",
        F.lit(None).cast("binary").alias("value"),
    )


def moderate_log(spark: SparkSession, records: DataFrame, out_dir: str, type_name: str = DEFAULT_TYPE) -> DataFrame:
    """Moderate raw records (``topic, log_partition, log_offset, ts, key,
    value``) and write, under ``out_dir``: ``parsed``, ``moderated``,
    ``quarantine`` (undecodable records and invalid messages, with a reason)
    and ``outgoing``, the records to publish, which are returned with the
    position of the message they stand for."""
    path = f"{out_dir}/parsed"
    wire.parse_records(with_position(records)).write.mode("overwrite").parquet(path)
    parsed = spark.read.parquet(path)

    rules = mask_rules(wire.word_updates_of(parsed)).withColumn("hi", F.lit(None).cast(POSITION))
    routed = moderate_routed(wire.messages_of(parsed), wire.block_updates_of(parsed), rules=rules)
    path = f"{out_dir}/moderated"
    routed.write.mode("overwrite").parquet(path)
    routed = spark.read.parquet(path)

    bad_records = wire.rejects_of(parsed).select(*QUARANTINE_COLUMNS)
    bad_records.unionByName(invalid_records(routed)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    path = f"{out_dir}/outgoing"
    outgoing_records(routed, type_name).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def moderate_broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log moderated by record time, as records ready to publish."""
    records = tables.read_table(spark, tables_dir, "wire_records").drop("seq")
    return moderate_log(spark, records, work_dir(spark, "broker"))
