"""Masking with words that are banned and lifted again and again."""

import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from mutegate.operators import masking
from mutegate.operators.words import mask_rules


def brute_force(updates, messages):
    """``(seq, pos)`` of all masked pieces, with lifts honoured."""
    flags = {}
    for seq, word, banned in sorted(updates):
        flags.setdefault(word, ([], []))
        flags[word][0].append(seq)
        flags[word][1].append(banned)

    def banned(word, seq):
        seqs, values = flags[word]
        at = bisect_left(seqs, seq)
        return at > 0 and values[at - 1]

    return {
        (seq, pos)
        for seq, content in messages
        for pos, piece in enumerate(content.split(" "))
        if any(word.lower() == piece.lower() and banned(word, seq) for word in flags)
    }


@pytest.mark.parametrize("many", [masking.MANY_BANS, 1, 10**9])
def test_words_that_flip_often(spark, monkeypatch, many):
    monkeypatch.setattr(masking, "MANY_BANS", many)
    rng = random.Random(3)
    seqs = list(range(100, 6100))
    rng.shuffle(seqs)
    kinds = ["spam", "Spam", "SPAM", "spam", "ham"] * 400 + ["eggs", "toast", "Toast"]
    updates = [(seqs.pop(), word, rng.random() < 0.5) for word in kinds]
    messages = [(seq, rng.choice(["spam", "a SPAM ham", "eggs spam spam", "toast", "none"])) for seq in seqs]
    rules = mask_rules(spark.createDataFrame(updates, "seq long, word string, banned boolean"), "as_of", lift=True)
    sent = spark.createDataFrame(messages, "seq long, content string").withColumn("sender", F.lit("user1"))
    found = masking.matched_pieces(sent, rules, ("sender",))
    assert found.columns == ["seq", "sender", "pos", "token", "word"]
    rows = [(r.seq, r.pos) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(updates, messages)


def test_equal_places_in_the_order(spark, monkeypatch):
    """A rule counts strictly between its bounds, and open bounds always."""
    monkeypatch.setattr(masking, "MANY_BANS", 1)
    rules = spark.createDataFrame([("a", 3, 5), ("a", 5, 7), ("b", None, 4), ("b", 6, None)], "word_fold string, lo long, hi long")
    sent = spark.createDataFrame([(i, "a b") for i in range(1, 9)], "seq long, content string")
    found = sorted((r.word, r.seq) for r in masking.matched_pieces(sent, rules).collect())
    assert found == [("a", 4), ("a", 6), ("b", 1), ("b", 2), ("b", 3), ("b", 7), ("b", 8)]
    assert masking.matched_pieces(sent.where("false"), rules).count() == 0
