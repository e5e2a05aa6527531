"""Banned words looked up where the messages are."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mutegate.operators import rule_index
from mutegate.operators.blocking import AS_OF, SNAPSHOT
from mutegate.operators.rule_index import RuleIndex, banned_positions
from mutegate.plans.moderate import compare_modes, moderate_routed
from mutegate.plans.reports import count_masked_tokens
from mutegate.streaming.events import tag_events
from mutegate.streaming.moderation import ModerationStream

RULES = "word_fold string, lo long, hi long"


def test_every_ban_is_found_at_every_place():
    """Against a comparison with each ban, with open, equal and overlapping bounds."""
    rng = random.Random(5)
    rules = []
    for word in ["spam", "ham", "σπαμ"] * 8:
        lo = rng.choice([None, *range(20)])
        rules.append((word, lo, rng.choice([None, *range((lo or 0) + 1, 24)])))
    names, los, his = zip(*rules)
    table = pa.table({"word_fold": pa.array(names), "lo": pa.array(los, pa.int64()), "hi": pa.array(his, pa.int64())})
    for some in (table, table.slice(0, 2), table.slice(0, 0)):
        texts = ["spam  ham", "", None, " σπαμ x spam ", "  ", "ham"] * 25
        seqs = [n // 6 for n in range(150)]
        found = RuleIndex(some).positions(pa.array(texts), pa.array(seqs)).to_pylist()
        in_force = [tuple(r.values()) for r in some.to_pylist()]
        for text, seq, got in zip(texts, seqs, found):
            banned = {w for w, lo, hi in in_force if (lo is None or lo < seq) and (hi is None or seq < hi)}
            assert got == [i for i, piece in enumerate((text or "").split(" ")) if piece in banned]


def test_null_seq_and_case(spark):
    rules = spark.createDataFrame([("σπαμ", None, None), ("i", 3, None)], RULES)
    rows = [(5, "a ΣΠΑΜ σπας σπαμ"), (None, "σπαμ"), (5, "İ ı I"), (3, "i"), (5, None)]
    sent = spark.createDataFrame(rows, "seq long, content string").coalesce(1)
    found = [r[0] for r in sent.select(banned_positions(rules)(F.col("content"))).collect()]
    assert found == [[1, 3], [], [0, 1, 2], [], []]


@pytest.fixture
def logs(spark):
    messages = [(n, "ann", "bob" if n % 3 else "Eve", "ann", f"some SPAM  and ham {n} ", False) for n in range(10, 60)]
    messages += [(60, "ann", None, "ann", "spam", False), (61, "ann", "bob", "ann", None, False), (62, None, "bob", "x", " ", False)]
    blocks = [(30, "ann", "ann", ["eve"])]
    words = [(20, "spam", True), (35, "Spam", True), (40, "spam", False), (45, "Spam", False), (50, "ham", True)]
    return (
        spark.createDataFrame(messages, "seq long, key string, sender string, receiver string, content string, blocked boolean"),
        spark.createDataFrame(blocks, "seq long, key string, user_name string, blocked_users array<string>"),
        spark.createDataFrame(words, "seq long, word string, banned boolean"),
    )


@pytest.mark.parametrize("timing, lift", [(AS_OF, False), (AS_OF, True), (SNAPSHOT, False), (SNAPSHOT, True)])
def test_too_many_rules_for_a_task_mask_alike(logs, monkeypatch, timing, lift):
    held = moderate_routed(*logs, timing=timing, lift=lift)
    monkeypatch.setattr(rule_index, "MOST_RULES", 0)
    joined = moderate_routed(*logs, timing=timing, lift=lift)
    assert held.schema == joined.schema and held.count() == joined.count() == 53
    assert held.exceptAll(joined).isEmpty()


def moved_by_seq(frame):
    return "hashpartitioning(seq" in frame._jdf.queryExecution().executedPlan().toString()


def test_a_stream_with_lifts_moves_no_message(spark, logs, scratch):
    events = tag_events(logs[0].withColumn("sent_at", F.lit(None).cast("timestamp")), *logs[1:])
    handler = ModerationStream(scratch + "/lifts/state", scratch + "/lifts/out", lift=True)
    handler.store_rules(events, 0)
    assert not moved_by_seq(handler.route(spark, events, 0))


def test_comparing_two_modes_moves_no_message(logs):
    assert not moved_by_seq(compare_modes(*logs, (AS_OF, False), (SNAPSHOT, False)))


def rewrites_whole_messages(frame):
    """Whether rare letters are folded message by message, not once for each word."""
    lookups = [x for x in frame._jdf.queryExecution().optimizedPlan().toString().splitlines() if "positions(" in x]
    assert lookups
    return any("translate(CASE" in x for x in lookups)


def test_lifts_rewrite_no_whole_message(logs):
    assert not rewrites_whole_messages(moderate_routed(*logs, lift=True))


def test_a_restarted_stream_rewrites_no_whole_message(spark, logs, scratch):
    events = tag_events(logs[0].withColumn("sent_at", F.lit(None).cast("timestamp")), *logs[1:])
    ModerationStream(scratch + "/again/state", scratch + "/again/out")(events, 0)
    again = ModerationStream(scratch + "/again/state", scratch + "/again/out")
    assert not rewrites_whole_messages(again.route(spark, events, 0))


def test_lifts_move_no_message(logs):
    assert not moved_by_seq(moderate_routed(*logs, lift=True))


def test_counting_masks_moves_no_message(spark, data_dir):
    assert not moved_by_seq(count_masked_tokens(spark, f"{data_dir}/sf0.001"))
