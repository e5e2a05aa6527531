"""Compacted rule logs moderate as the full ones do."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mutegate.operators import wire
from mutegate.plans.compaction import compact_raw_log, compact_rule_logs
from mutegate.plans.moderate import moderate
from mutegate.sources import tables


def as_log(compacted):
    """Compacted records in an order that keeps each key's own."""
    order = Window.orderBy("pos", "topic", "key")
    return compacted.select(
        F.row_number().over(order).cast("long").alias("seq"), "topic", F.lit(0).alias("log_partition"),
        F.row_number().over(order).cast("long").alias("log_offset"), "key", "value",
    )


def test_records_kept(spark, scratch):
    rows = [
        ("user_info", b"user1", b'{"userName":"user1","blockedUsers":["a","b"]}'),
        ("user_info", b"user1", b'{"userName":"x","blockedUsers":["B","a",null]}'),
        ("user_info", None, b'{"userName":"user1","blockedUsers":["c"]}'),
        ("user_info", b"user2", b'{"userName":'),
        ("cenz_words", b"spam", b"\x01"), ("cenz_words", b"spam", b"\x00"), ("cenz_words", b"spam", None),
        ("cenz_words", b"Spam", b"\x00"), ("cenz_words", b"Spam", b"\x01"),
        ("cenz_words", b"ham", b"\x00"), ("cenz_words", b"eggs", b"\x02"), ("new_messages", b"user1", b"{}"),
    ]
    made = [(i, t, 0, i, k, v) for i, (t, k, v) in enumerate(rows)]
    log = spark.createDataFrame(made, "seq long, topic string, log_partition int, log_offset long, key binary, value binary")
    got = {(r.topic, bytes(r.key), r.pos): bytes(r.value) for r in compact_raw_log(spark, log, scratch + "/compact").collect()}
    lists = json.loads(got.pop(("user_info", b"user1", 0)))
    assert lists == {"userName": "user1", "blockedUsers": ["a", "b", "B", None]}
    assert got == {("cenz_words", b"spam", 0): b"\x01", ("cenz_words", b"spam", 1): b"\x00", ("cenz_words", b"Spam", 0): b"\x01"}
    assert spark.read.parquet(scratch + "/compact/quarantine").count() == 2
    assert compact_raw_log(spark, log.where("false"), scratch + "/compact_none").count() == 0


@pytest.mark.parametrize("lift", [False, True])
def test_later_messages_are_moderated_alike(spark, data_dir, scratch, lift):
    folder = f"{data_dir}/sf0.001"
    full = tables.read_table(spark, folder, "wire_records")
    compacted = compact_rule_logs(spark, folder)
    short = as_log(compacted)
    again = compact_raw_log(spark, short, f"{scratch}/compact_again_{lift}")
    assert again.exceptAll(compacted).isEmpty() and compacted.exceptAll(again).isEmpty() and not compacted.isEmpty()
    last = max(full.agg(F.max("seq")).first()[0], short.agg(F.max("seq")).first()[0])
    later = tables.messages(spark, folder).withColumn("seq", F.col("seq") + last + 1)
    rows = [
        moderate(later, wire.decode_block_updates(log), wire.decode_word_updates(log), lift=lift).select("seq", "content", "blocked")
        for log in (full, short)
    ]
    assert sorted(rows[0].collect()) == sorted(rows[1].collect())
    assert not rows[0].where("blocked").isEmpty() and not rows[0].where("content like '%***%'").isEmpty()
