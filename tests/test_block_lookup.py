"""Block lists are looked up where the messages are, however long their log is."""

import pytest

from mutegate.operators import blocking
from mutegate.operators.blocking import AS_OF, SNAPSHOT, block_edges, with_blocked
from mutegate.plans.moderate import moderate_routed
from mutegate.plans.reports import count_masked_tokens


@pytest.fixture
def long_logs(spark):
    """No log is small enough for Spark to broadcast it unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def moves_messages(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    return "SortMergeJoin" in plan


@pytest.fixture
def logs(spark):
    messages = [(n, "ann", "Eve" if n % 2 else None, "ann", "spam", False) for n in range(10)] + [(10, None, "eve", "x", "a", False)]
    return (
        spark.createDataFrame(messages, "seq long, key string, sender string, receiver string, content string, blocked boolean"),
        spark.createDataFrame([(6, "ann", "ann", ["eve"]), (4, "ann", "ann", ["EVE", None])], "seq long, key string, user_name string, blocked_users array<string>"),
        spark.createDataFrame([(2, "spam", True), (6, "spam", False)], "seq long, word string, banned boolean"),
    )


@pytest.mark.parametrize("timing, blocked", [(AS_OF, [5, 7, 9]), (SNAPSHOT, [1, 3, 5, 7, 9])])
def test_too_many_edges_for_a_broadcast_block_alike(logs, long_logs, monkeypatch, timing, blocked):
    held = with_blocked(logs[0], block_edges(logs[1]), timing)
    monkeypatch.setattr(blocking, "MOST_EDGES", 0)
    joined = with_blocked(logs[0], block_edges(logs[1]), timing)
    assert not moves_messages(held) and moves_messages(joined)
    assert sorted(held.collect(), key=str) == sorted(joined.collect(), key=str)
    assert sorted(r.seq for r in held.where("blocked").collect()) == blocked


def test_lifts_with_a_long_block_log_move_no_message(logs, long_logs):
    routed = moderate_routed(*logs, lift=True)
    assert not moves_messages(routed)
    assert {r.seq: r.content for r in routed.where("route = 'delivered'").collect()} == {1: "spam", 3: "***", 10: "a"}


def test_counting_masks_with_a_long_block_log_moves_no_message(spark, data_dir, long_logs):
    assert not moves_messages(count_masked_tokens(spark, f"{data_dir}/sf0.001"))
