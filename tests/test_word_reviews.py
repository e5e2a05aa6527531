"""Word reviews and the whole exchange against plain Python."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.plans import admin, exchange, word_reviews
from mutegate.plans.jobs import moderation_audit
from mutegate.sources import tables

LETTERS = re.compile(r"[^\W\d_]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request, data_dir):
    return f"{data_dir}/{request.param}"


def folds(spark, words):
    rows = spark.createDataFrame([(w,) for w in set(words)], "w string")
    return dict(rows.select("w", fold("w")).collect())


def bans(spark, sf):
    """First ban of each folded word."""
    rows = tables.word_updates(spark, sf).where("banned and word is not null")
    return dict(rows.groupBy(fold("word")).agg(F.min("seq")).collect())


def test_escaped_words_and_candidates(spark, sf):
    delivered = [r for r in moderation_audit(spark, sf).collect() if r.outcome != "blocked"]
    runs = {i: LETTERS.findall(r.content_after) for i, r in enumerate(delivered)}
    low, banned = folds(spark, [w for ws in runs.values() for w in ws]), bans(spark, sf)
    escaped, seen = [], defaultdict(lambda: [0, 0])
    for i, r in enumerate(delivered):
        escaped += [(r.seq, p, w, low[w]) for p, w in enumerate(runs[i]) if banned.get(low[w], r.seq) < r.seq]
        for w in {low[w] for w in runs[i]} - set(banned):
            seen[w][0] += 1
            seen[w][1] += r.masks > 0
    assert sorted(map(tuple, word_reviews.escaped_banned_words(spark, sf).collect())) == sorted(escaped)
    usual = sum(r.masks > 0 for r in delivered) / len(delivered)
    got = {r.word: (r.messages, r.masked, r.score) for r in word_reviews.ban_candidates(spark, sf).collect()}
    assert got == {w: (n, m, pytest.approx(m / n / usual) if usual else None) for w, (n, m) in seen.items()}


def test_preview_of_requested_bans(spark, sf):
    delivered = [r for r in moderation_audit(spark, sf).collect() if r.outcome != "blocked"]
    receiver = dict(tables.messages(spark, sf).select("seq", "receiver").collect())
    wanted = [r for r in word_reviews.word_rule_changes(tables.read_table(spark, sf, "word_requests")).collect() if r.banned]
    low = folds(spark, [w for r in delivered for w in r.content_before.split(" ")] + [r.word for r in wanted])
    banned, hits = bans(spark, sf), defaultdict(list)
    for r in delivered:
        for w in r.content_before.split(" "):
            if w and not banned.get(low[w], r.seq) < r.seq:
                hits[low[w]].append(r.seq)
    want = set()
    for r in wanted:
        found = hits[low[r.word]]
        want.add((r.batch_id, r.word, len(found), len(set(found)), len({receiver[s] for s in found} - {None})))
    assert {tuple(r) for r in word_reviews.preview_word_requests(spark, sf).collect()} == want


def test_exchange_keeps_every_published_message_once(spark, sf):
    sent = {r.seq: r for r in admin.publish_messages(spark, sf).collect()}
    got = exchange.exchange_messages(spark, sf).collect()
    lists = {r.key: r.blocked_users for r in admin.publish_block_updates(spark, sf).collect()}
    words = [r.word for r in admin.publish_word_updates(spark, sf).collect() if r.banned]
    texts = [w for r in sent.values() for w in (r.content or "").split(" ")]
    names = [r.sender for r in sent.values()] + [u for us in lists.values() for u in us]
    low = folds(spark, texts + words + names)
    banned, want = {low[w] for w in words} - {""}, []
    for r in sent.values():
        blocked = low[r.sender] in {low[u] for u in lists.get(r.key, [])}
        if blocked:
            want.append((r.seq, r.content, True))
        elif r.content is not None:
            pieces = ["***" if low[w] in banned else w for w in r.content.rstrip(" ").split(" ")]
            want.append((r.seq, " ".join(pieces), False))
    assert sorted(((r.seq, r.content, r.blocked) for r in got), key=str) == sorted(want, key=str)


def test_new_rules_govern_later_messages_only(spark, sf, scratch):
    """A log that has records already keeps them, and they are not returned."""
    log, requests = f"{scratch}/{sf[-3:]}_word_log", tables.read_table(spark, sf, "word_requests")
    last = admin.latest_seq(tables.messages(spark, sf), tables.word_updates(spark, sf))
    first = admin.publish_word_updates_job(spark, requests, last, log)
    again = admin.publish_word_updates_job(spark, requests, admin.latest_seq(first), log)
    assert first.agg(F.min("seq")).first()[0] > last and again.count() == first.count()
    assert spark.read.parquet(log).count() == 2 * first.count()
    assert sorted(spark.read.parquet(log).columns) == sorted(tables.WORD_UPDATES.names)
