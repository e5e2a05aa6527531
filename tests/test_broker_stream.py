"""The service on broker records against the batch job."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mutegate.plans.broker import moderate_log
from mutegate.sources import tables
from mutegate.streaming.broker import BrokerStream, drain, read_record_stream

RULES = {"user_info": 3, "cenz_words": 3}


def _land(records, path, parts):
    """One file per part: partitions in offset order, dealt by ``parts``."""
    for part in range(parts):
        records.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(df.select("log_partition", "log_offset", "topic", "value").collect())


@pytest.fixture(scope="module")
def records(spark, data_dir):
    raw = tables.read_table(spark, f"{data_dir}/sf0.001", "wire_records").drop("seq")
    return raw.where(F.col("topic").isin("new_messages", *RULES))


@pytest.fixture(scope="module")
def expected(spark, records, scratch):
    out = moderate_log(spark, records, scratch + "/batch")
    return _rows(out), spark.read.parquet(scratch + "/batch/quarantine").count()


def _partitions(records):
    found = records.where("topic <> 'new_messages'").groupBy("topic").agg(F.countDistinct("log_partition").alias("n"))
    return {r.topic: r.n for r in found.collect()}


@pytest.mark.parametrize("cut", ["messages first", "uneven"])
def test_any_cut_gives_the_batch_result(spark, records, expected, scratch, cut):
    share = F.percent_rank().over(Window.partitionBy("topic", "log_partition").orderBy("log_offset"))
    if cut == "messages first":
        part = F.when(F.col("topic") == "new_messages", F.floor(share * 1.99)).otherwise(2 + F.floor(share * 1.99))
    else:
        part = F.floor(share ** (F.col("log_partition") + 1) * 3.99)
    base = f"{scratch}/{cut.replace(' ', '_')}"
    _land(records.withColumn("part", part), base + "/landing", 4)
    stream = BrokerStream(base + "/state", base + "/out", _partitions(records))
    drain(read_record_stream(spark, base + "/landing", 1), stream, base + "/checkpoint")
    assert (_rows(stream.outgoing(spark)), stream.quarantine(spark).count()) == expected
    drain(read_record_stream(spark, base + "/landing", 1), stream, base + "/checkpoint")
    assert _rows(stream.outgoing(spark)) == expected[0]


def test_messages_wait_for_rules_and_are_never_revised(spark, scratch):
    schema = "topic STRING, log_partition INT, log_offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY"

    def at(minute):
        return dt.datetime(2026, 3, 1, 0, minute)

    def message(offset, minute):  # made up for this test
        value = json.dumps({"content": "bad day", "receiver": "user1", "sender": "user2", "blocked": False})
        return ("new_messages", 0, offset, at(minute), b"user1", value.encode())

    def found():
        return {r.log_offset: json.loads(r.value)["content"] for r in stream.outgoing(spark).collect()}

    stream = BrokerStream(scratch + "/wait", scratch + "/wait_out", {"cenz_words": 2})
    batches = [
        [message(0, 10), message(1, 30), ("cenz_words", 0, 0, at(40), b"good", b"\x01")],
        [("cenz_words", 1, 0, at(5), b"bad", b"\x01"), ("cenz_words", 1, 1, at(12), b"ugly", b"\x01")],
        [message(2, 11), ("cenz_words", 1, 2, at(11), b"day", b"\x01")],
    ]
    wanted = [{}, {0: "*** day"}, {0: "*** day", 2: "*** day"}]
    for n, (rows, want) in enumerate(zip(batches, wanted)):
        for _ in range(2):  # a repeated batch changes nothing
            stream(spark.createDataFrame(rows, schema), n)
            assert found() == want
    stream.finish(spark)
    assert found() == wanted[-1] | {1: "*** ***"}
    stream(spark.createDataFrame(batches[2], schema), 2)  # the last batch is replayed after the run ended
    stream(spark.createDataFrame([("cenz_words", 1, 3, at(50), b"late", b"\x01"), message(3, 20)], schema), 3)
    stream.finish(spark)
    assert found() == wanted[-1] | {1: "*** ***", 3: "*** ***"}
