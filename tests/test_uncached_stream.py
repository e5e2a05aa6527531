"""The moderation stream keeps no message in memory, and counts what it wrote."""

import pytest
from pyspark.sql import functions as F

from mutegate.plans.feedback import auto_block_records
from mutegate.session import RECOMMENDED_CONF
from mutegate.sources import tables
from mutegate.streaming.events import KIND_MESSAGE, tag_events
from mutegate.streaming.moderation import ROUTES, ModerationStream, read_counters, read_feedback_records, read_sink


@pytest.fixture
def events(spark):
    # Messages made up for this test; the first holds masks that its sender typed.
    messages = [
        (1, "ann", "bob", "ann", "*** *** ***", False, None),
        (5, "ann", "bob", "ann", "some spam ", False, None),
        (6, "ann", "EVE", "ann", "spam", False, None),
        (7, None, "bob", "ann", "hello", False, None),
        (8, "ann", None, "ann", "hello", False, None),
    ]
    blocks = spark.createDataFrame([(2, "ann", "ann", ["eve"], None)], tables.BLOCK_UPDATES)
    words = spark.createDataFrame([(3, "spam", True, None)], tables.WORD_UPDATES)
    return tag_events(spark.createDataFrame(messages, tables.MESSAGES), blocks, words)


@pytest.fixture
def cached(events, monkeypatch):
    """Every frame that is cached during a test."""
    frames, persist = [], type(events).persist
    monkeypatch.setattr(type(events), "persist", lambda frame, *level: frames.append(frame) or persist(frame, *level))
    return frames


def holds_messages(frames):
    return any("kind" not in f.columns or not f.where(F.col("kind") == KIND_MESSAGE).isEmpty() for f in frames)


def test_moderation_caches_no_message(spark, events, cached, scratch):
    base = scratch + "/uncached"
    ModerationStream(base + "/state", base + "/out")(events, 0)
    assert not holds_messages(cached)
    assert {r.seq: r.content for r in read_sink(spark, base + "/out", "delivered").collect()} == {
        1: "*** *** ***", 5: "some ***", 7: "hello"
    }


def test_counting_caches_no_message(spark, events, cached, scratch):
    base = scratch + "/uncached_counts"
    handler = ModerationStream(base + "/state", base + "/out")
    handler(events, 0)
    handler(events.where("false"), 1)
    assert not holds_messages(cached)
    assert tuple(read_counters(spark, base + "/out").first()) == (5, 1, 2, 2, False)


def test_a_replayed_batch_caches_no_message_and_counts_once(spark, events, cached, scratch):
    base = scratch + "/uncached_replay"
    for _ in range(2):
        ModerationStream(base + "/state", base + "/out")(events, 0)
    assert not holds_messages(cached)
    assert read_sink(spark, base + "/out", "delivered").count() == 3
    assert read_counters(spark, base + "/out").first().expected == 5


def test_feedback_caches_no_message(spark, events, cached, scratch):
    base = scratch + "/uncached_feedback"
    handler = ModerationStream(base + "/state", base + "/out", auto_block=True)
    handler(events, 0)
    handler(events.where("seq = 5"), 1)
    assert not holds_messages(cached)
    assert [tuple(r) for r in read_feedback_records(spark, base + "/out").collect()] == [(1, "ann", "ann", ["bob"])]
    assert [r.seq for r in read_sink(spark, base + "/out", "blocked").where("batch_id = 1").collect()] == [5]


def test_no_message_is_sorted_by_route_to_be_written():
    assert int(RECOMMENDED_CONF["spark.sql.maxConcurrentOutputFileWriters"]) >= len(ROUTES)


def test_feedback_cuts_only_messages_with_a_mask(spark, events, scratch):
    routed = ModerationStream(scratch + "/none", scratch + "/none").written(spark, 0)
    plan = auto_block_records(routed)._jdf.queryExecution().optimizedPlan().toString()
    assert "NOT Contains(content" in plan
