"""Late rules and the counts behind them against brute force."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.operators.overtaking import count_overtaken, count_smaller_larger
from mutegate.plans.late_rules import late_rule_records
from mutegate.sources import tables


def test_counts_of_one_range():
    rng = np.random.default_rng(3)
    for top in (1, 7, 1000):
        px, py, qx, qy = (rng.integers(0, top, n) for n in (300, 300, 90, 90))
        n = rng.integers(1, 5, 300)
        want = [int(n[(px < x) & (py > y)].sum()) for x, y in zip(qx, qy)]
        assert count_smaller_larger(px, py, n, qx, qy).tolist() == want


@pytest.mark.parametrize("size", [5, 40, 10_000])
def test_counts_over_many_ranges(spark, size):
    rng = random.Random(size)
    points = [(rng.choice("aab"), rng.randint(0, 60), rng.choice([5, rng.randint(-40, 40)]), rng.randint(1, 3)) for _ in range(400)]
    queries = [(i, rng.choice("abc"), rng.randint(-5, 70), rng.randint(-50, 50)) for i in range(80)]
    found = count_overtaken(
        spark.createDataFrame(queries, "id long, g string, x long, y long"),
        spark.createDataFrame(points, "g string, x long, y long, n long"),
        size,
    )
    want = {i: sum(n for h, px, py, n in points if h == g and px < x and py > y) for i, g, x, y in queries}
    assert {r.id: r.overtaken for r in found.collect()} == want


def _brute_force(messages, blocks, words, folds):
    found = set()
    for log, rules in (("block_updates", blocks), ("word_updates", words)):
        for r in {r.seq: r for r in rules}.values():
            over = [m for m in messages if m.seq < r.seq and m.sent_at > r.sent_at]
            if log == "block_updates":
                listed = {folds[u] for u in r.blocked_users or [] if u is not None}
                about = [m for m in over if m.key is not None and m.key == r.key and m.sender is not None and folds[m.sender] in listed]
            else:
                word = folds.get(r.word) if r.banned is not None else None
                about = [m for m in over if word and word in {folds[p] for p in (m.content or "").split(" ")}]
            if over:
                found.add((log, r.seq, r.sent_at, len(over), len(about)))
    return found


def _check(spark, messages, blocks, words, size):
    m, b, w = messages.collect(), blocks.collect(), words.collect()
    texts = {r.sender for r in m} | {u for r in b for u in r.blocked_users or []} | {r.word for r in w}
    texts |= {p for r in m for p in (r.content or "").split(" ")}
    table = spark.createDataFrame([(t,) for t in texts if t is not None], "t string")
    folds = {r.t: r.f for r in table.select("t", fold("t").alias("f")).collect()}
    found, totals = late_rule_records(messages, blocks, words, size)
    want = _brute_force(m, b, w, folds)
    assert {tuple(r) for r in found.collect()} == want
    assert found.count() == len(want) > 0
    assert {tuple(r) for r in totals.collect()} == {
        (log, len({r.seq for r in rules}), sum(x[0] == log for x in want)) for log, rules in (("block_updates", b), ("word_updates", w))
    }
    return want


def test_late_rules_of_the_tables(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    _check(spark, tables.messages(spark, path), *(tables.read_table(spark, path, t) for t in ("block_updates", "word_updates")), 500)


def test_late_rules_with_equal_times_and_odd_rows(spark):
    rng = random.Random(5)
    # A log made up for this test: few times, so that many are equal.

    def at():
        return dt.datetime(2026, 3, 1, 0, rng.randint(0, 6))

    users = ["user1", "USER1", "user2 ", None, ""]
    messages = [
        (i, rng.choice(["a", "b", None]), rng.choice(users), "x", rng.choice(["Spam  eggs", "spam, ham", None, "", "SPAM spam"]), False, at())
        for i in range(0, 200, 2)
    ]
    blocks = [(i, rng.choice(["a", "b", None]), "x", rng.choice([None, [], ["User1", "user1", None], ["user2"]]), at()) for i in range(1, 200, 10)]
    words = [(i, rng.choice(["spam", "EGGS", "", None, "ham"]), rng.choice([True, False, None]), at()) for i in range(3, 200, 10)]
    frames = [
        spark.createDataFrame(messages, "seq long, key string, sender string, receiver string, content string, blocked boolean, sent_at timestamp"),
        spark.createDataFrame(blocks + blocks[:3], "seq long, key string, user_name string, blocked_users array<string>, sent_at timestamp"),
        spark.createDataFrame(words + words[:3], "seq long, word string, banned boolean, sent_at timestamp"),
    ]
    want = _check(spark, *frames, 20)
    assert any(affected for *_, affected in want)
