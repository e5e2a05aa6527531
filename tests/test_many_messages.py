"""Masking with more messages than whose hits can be broadcast."""

import pytest

from mutegate.operators import masking
from mutegate.plans.moderate import moderate_routed
from mutegate.plans.stages import mask_stage
from mutegate.sources import tables


@pytest.fixture
def logs(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    return [t(spark, path) for t in (tables.messages, tables.block_updates, tables.word_updates)]


@pytest.mark.parametrize("timing, lift", [("as_of", False), ("as_of", True), ("snapshot", False)])
def test_both_ways_mask_alike(logs, monkeypatch, timing, lift):
    few = moderate_routed(*logs, timing=timing, lift=lift), mask_stage(logs[0], logs[2], timing, lift)
    monkeypatch.setattr(masking, "MANY_MESSAGES", 0)
    many = moderate_routed(*logs, timing=timing, lift=lift), mask_stage(logs[0], logs[2], timing, lift)
    for a, b in zip(few, many):
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).isEmpty()


def test_the_filter_finds_every_banned_word(spark):
    words = ["spam", "σπαμ", "straße", "x"]
    rules = spark.createDataFrame([(w,) for w in words], "word_fold string")
    texts = [(w, True) for w in ["a SPAM b", "ΣΠΑΜ", "Straße ", "\t x"]] + [(w, False) for w in ["spam,", "", "  ", None, "strasse"]]
    found = spark.createDataFrame(texts, "content string, want boolean")
    found = found.withColumn("got", masking.may_hold_rule_word("content", rules))
    assert found.where("got <> want or got is null").isEmpty()
    nothing = masking.may_hold_rule_word("content", rules.limit(0))
    assert found.where(nothing).isEmpty()


def test_bodies_without_a_hit_are_not_shuffled(spark, logs, monkeypatch):
    """With nothing broadcast, only rows behind the filter are exchanged by seq."""
    monkeypatch.setattr(masking, "MANY_MESSAGES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        masked = masking.mask_messages(logs[0], spark.createDataFrame([("spam", None, None)], "word_fold string, lo long, hi long"))
        plan = masked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning(seq" in plan
    first_branch = plan.split("Union", 1)[1].split("SortMergeJoin", 1)[0]
    assert "Exchange" not in first_branch
