"""Broker to broker, replay of the quarantine, and both against brute force."""

import datetime as dt
import json

from pyspark.sql import functions as F

from mutegate.operators import wire
from mutegate.plans import broker
from mutegate.plans.moderate import moderate
from mutegate.plans.wire import DECODED_COLUMNS, ingest_raw_log, replay_quarantine
from mutegate.sources import tables

SOURCE = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"


def _message(content, sender="user2", **more):
    return json.dumps({"content": content, "receiver": "user1", "sender": sender, "blocked": False} | more).encode()


def test_records_go_from_broker_to_broker(spark, scratch):
    def at(second):
        return dt.datetime(2026, 3, 1, 0, 0, second)

    # Messages and rules made up for this test.
    rows = [
        ("new_messages", 0, 0, at(5), b"user1", _message("bad word")),
        ("new_messages", 0, 1, at(6), b"user1", _message("Bad word")),
        ("new_messages", 1, 0, at(6), None, _message("bad bad")),
        ("new_messages", 1, 1, at(8), b"user1", _message("bad", "USER3")),
        ("new_messages", 1, 2, at(7), b"user1", _message("fine", "user3")),
        ("new_messages", 1, 3, at(9), b"user1", _message("fine", None)),
        ("new_messages", 1, 4, at(9), b"user1", None),
        ("new_messages", 1, 5, at(9), b"user1", b'{"content":'),
        ("new_messages", 1, 6, at(9), b"\xff", _message("fine")),
        ("cenz_words", 0, 0, at(5), b"BAD", b"\x01"),
        ("user_info", 0, 0, at(7), b"user1", b'{"userName":"user1","blockedUsers":["user3"]}'),
    ]
    records = broker.from_broker(spark.createDataFrame(rows[::-1], SOURCE))
    out = broker.moderate_log(spark, records, scratch + "/broker", type_name="Note")
    got = {(r.log_partition, r.log_offset): r for r in out.collect()}
    assert {k: (r.topic, r.key and bytes(r.key), json.loads(r.value)["content"]) for k, r in got.items()} == {
        (0, 0): ("processed_messages", b"user1", "bad word"),
        (0, 1): ("processed_messages", b"user1", "*** word"),
        (1, 0): ("processed_messages", None, "*** ***"),
        (1, 1): ("blocked_messages", b"user1", "bad"),
        (1, 2): ("processed_messages", b"user1", "fine"),
        (1, 6): ("processed_messages", b"\xff", "fine"),
    }
    assert all([(h.key, bytes(h.value)) for h in r.headers] == [("__TypeId__", b"Note")] for r in got.values())
    assert broker.to_broker(out).columns == ["topic", "key", "value", "headers"]
    bad = spark.read.parquet(scratch + "/broker/quarantine").collect()
    assert {(r.log_offset, r.reason) for r in bad} == {(3, "null_sender"), (5, "bad_json")}


def test_record_time_in_place_of_arrival(spark, data_dir, scratch):
    """With distinct times that follow ``seq``, both orders moderate alike."""
    raw = tables.read_table(spark, f"{data_dir}/sf0.001", "wire_records")
    timed = raw.withColumn("ts", F.timestamp_micros("seq")).drop("seq")
    got = broker.moderate_log(spark, timed, scratch + "/timed")
    want = ingest_raw_log(spark, raw, scratch + "/arrival")
    want = wire.encode_messages(want, "blocked").join(raw.select("seq", "log_partition", "log_offset"), "seq")
    blocked = (F.col("topic") == "blocked_messages").alias("blocked")
    cols = ["log_partition", "log_offset", "value"]
    assert got.count() > 0
    assert sorted(got.select(*cols, blocked).collect()) == sorted(want.select(*cols, "blocked").collect())


def test_replay_completes_the_ingest(spark, data_dir, scratch):
    """Replayed and ingested messages together are what moderation gives
    once every text flag is a boolean."""
    raw = tables.read_table(spark, f"{data_dir}/sf0.01", "wire_records")
    replayed = replay_quarantine(spark, raw, scratch + "/replay")
    ingested = ingest_raw_log(spark, raw, scratch + "/first")
    text = F.regexp_replace(F.col("value").cast("string"), r'"blocked":\s*"(true|false)"', '"blocked":$1')
    mended = raw.withColumn("value", F.when(F.col("topic") == "new_messages", text.cast("binary")).otherwise(F.col("value")))
    want = moderate(wire.decode_messages(mended), wire.decode_block_updates(raw), wire.decode_word_updates(raw))
    assert replayed.count() > 0
    assert sorted(replayed.unionByName(ingested).collect()) == sorted(want.select(*DECODED_COLUMNS).collect())
    left = spark.read.parquet(scratch + "/replay/quarantine").where("reason = 'bad_json'")
    assert left.count() == wire.quarantine(mended).where("reason = 'bad_json'").count()


def test_only_the_flag_may_be_at_fault(spark, scratch):
    # Records made up for this test, most of them broken on purpose.
    values = {
        1: _message("a", blocked="true"),
        2: _message("b", blocked=[1]),
        3: _message(5, blocked="true"),
        4: _message("d", sender=7),
        5: _message("e", blocked="true") + b" x",
        6: _message("f", sender=None, blocked=1),
        7: _message("g"),
    }
    rows = [(i, "new_messages", 0, i, None, b"user1", v) for i, v in values.items()]
    raw = spark.createDataFrame(rows, tables.WIRE_RECORDS)
    got = replay_quarantine(spark, raw, scratch + "/flags").collect()
    assert {(r.seq, r.content, r.blocked) for r in got} == {(1, "a", False), (2, "b", False)}
    left = spark.read.parquet(scratch + "/flags/quarantine").collect()
    assert {(r.seq, r.reason) for r in left} == {(3, "bad_json"), (4, "bad_json"), (5, "bad_json"), (6, "null_sender")}


def test_repeated_members_are_fine(spark):
    # Records made up for this test.
    values = {
        "new_messages": b'{"x":1,"x":{"y":2},"content":"a","content":"b","sender":"user2"}',
        "user_info": b'{"x":1,"x":2,"userName":"user1","blockedUsers":["user2"]}',
    }
    rows = [(i, t, 0, 0, None, b"user1", v) for i, (t, v) in enumerate(values.items())]
    raw = spark.createDataFrame(rows, tables.WIRE_RECORDS)
    assert [(r.content, r.sender) for r in wire.decode_messages(raw).collect()] == [("b", "user2")]
    assert [r.blocked_users for r in wire.decode_block_updates(raw).collect()] == [["user2"]]
    assert wire.quarantine(raw).isEmpty()
