"""Jobs over the raw message log: decode, encode, quarantine, health, ingest.

``ingest_raw_log`` is the whole service fed from raw broker records: every
record is decoded once with its topic's fixed schema, undecodable records
and invalid messages go to a quarantine, messages are moderated as of
arrival, and the blocked and delivered messages are written back encoded as
records (``encoded/route=blocked`` and ``encoded/route=delivered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.operators import wire
from mutegate.plans.moderate import ROUTE_INVALID, moderate_routed
from mutegate.session import work_dir
from mutegate.sources import tables

DECODED_COLUMNS = ["seq", "key", "sender", "receiver", "content", "blocked"]


def _wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "wire_records")


def decode_topic(spark: SparkSession, records: DataFrame, topic: str, out_dir: str) -> DataFrame:
    """Decode one topic of a raw log: every record is parsed once, the
    undecodable ones are written to ``out_dir/quarantine`` and the decoded
    rows to ``out_dir/decoded``, which is returned."""
    parsed_path = f"{out_dir}/parsed"
    wire.parse_records(records.where(F.col("topic") == topic)).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    wire.rejects_of(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    pick = {
        tables.TOPIC_MESSAGES: wire.messages_of,
        tables.TOPIC_BLOCK_UPDATES: wire.block_updates_of,
        tables.TOPIC_WORD_UPDATES: wire.word_updates_of,
    }[topic]
    pick(parsed).write.mode("overwrite").parquet(f"{out_dir}/decoded")
    return spark.read.parquet(f"{out_dir}/decoded")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode message records; undecodable ones go to a quarantine table."""
    return decode_topic(spark, _wire(spark, tables_dir), tables.TOPIC_MESSAGES, work_dir(spark, "decode_messages"))


def decode_block_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode block-list records; undecodable ones go to a quarantine table."""
    return decode_topic(spark, _wire(spark, tables_dir), tables.TOPIC_BLOCK_UPDATES, work_dir(spark, "decode_block_updates"))


def decode_word_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode word-rule records; bad flags go to a quarantine table."""
    return decode_topic(spark, _wire(spark, tables_dir), tables.TOPIC_WORD_UPDATES, work_dir(spark, "decode_word_updates"))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the message table as broker records."""
    return wire.encode_messages(tables.messages(spark, tables_dir))


def encode_block_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the block-list log as broker records."""
    return wire.encode_block_updates(tables.block_updates(spark, tables_dir))


def encode_word_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the word-rule log as broker records."""
    return wire.encode_word_updates(tables.word_updates(spark, tables_dir))


def quarantine_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record its topic's decoder rejects, with the reason."""
    return wire.quarantine(_wire(spark, tables_dir))


def wire_log_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: counts, deletion markers, null keys, rejects, gaps."""
    return wire.log_health(_wire(spark, tables_dir))


def dedupe_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log without producer retries."""
    return wire.drop_retries(_wire(spark, tables_dir))


def moderate_parsed(parsed: DataFrame) -> DataFrame:
    """Moderate the messages of a parsed raw log as of arrival; the routed
    frame (with ``route`` and ``reason``) is returned."""
    return moderate_routed(wire.messages_of(parsed), wire.block_updates_of(parsed), wire.word_updates_of(parsed))


def _write_outcome(spark: SparkSession, routed: DataFrame, rejects: DataFrame, out_dir: str) -> DataFrame:
    """Write moderated messages once as ``moderated``, and from it the encoded
    outputs and, with ``rejects``, the quarantine; return the valid rows."""
    path = f"{out_dir}/moderated"
    routed.write.mode("overwrite").parquet(path)
    routed = spark.read.schema(routed.schema).parquet(path)
    bad_messages = routed.where(F.col("route") == ROUTE_INVALID).select(
        "seq", F.lit(tables.TOPIC_MESSAGES).alias("topic"), "reason", F.lit(None).cast("binary").alias("value")
    )
    bad_records = rejects.select("seq", "topic", "reason", "value")
    bad_records.unionByName(bad_messages).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = routed.where(F.col("route") != ROUTE_INVALID)
    wire.encode_messages(valid, "route").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("route").parquet(f"{out_dir}/encoded")
    return valid.select(*DECODED_COLUMNS)


def _parse_once(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    path = f"{out_dir}/parsed"
    wire.parse_records(records).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_raw_log(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Run the service over raw records and write, under ``out_dir``:
    ``parsed`` (every record decoded once), ``moderated``, ``quarantine``
    (undecodable records and invalid messages, with a reason), and ``encoded``
    (blocked and delivered records). The valid moderated rows are returned."""
    parsed = _parse_once(spark, records, out_dir)
    return _write_outcome(spark, moderate_parsed(parsed), wire.rejects_of(parsed), out_dir)


def ingest_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw log; return the moderated messages as written."""
    return ingest_raw_log(spark, _wire(spark, tables_dir), work_dir(spark, "ingest"))


def replay_quarantine(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Moderate the quarantined messages of a raw log whose only fault is the
    type of their ``blocked`` flag, as of their arrival. Outputs are laid out
    as by :func:`ingest_raw_log`; all other rejects stay in the quarantine."""
    parsed = _parse_once(spark, records, out_dir)
    routed = moderate_routed(
        wire.recovered_messages(parsed), wire.block_updates_of(parsed), wire.word_updates_of(parsed)
    )
    return _write_outcome(spark, routed, wire.rejects_of(parsed).where(~wire.recoverable()), out_dir)


def replay_quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages recovered from the quarantine of the raw log, moderated."""
    return replay_quarantine(spark, _wire(spark, tables_dir), work_dir(spark, "replay"))
