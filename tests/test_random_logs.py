"""Random small logs full of awkward rows, moderated by Spark in every mode
and by a direct Python reading of the rules; the two must agree row for row.
The rows are made up for the test."""

import random

import pytest

from mutegate.plans.moderate import moderate
from mutegate.sources.tables import BLOCK_UPDATES, MESSAGES, WORD_UPDATES

NAMES = ["user1", "USER1", "User1", " user1", "user2", "İlker", "ilker", "ılker", "straße", "STRASSE", "Σοφία", "σοφία"]
WORDS = ["spam", "Spam", "SPAM", "ham", "ſpam", "straße", "ΟΔΟΣ", "οδος", "İstanbul", "istanbul", "a b", "", "x,"]
PIECES = ["spam", "Spam", "ham", "ſpam", "οδος", "ΟΔΟΣ", "ISTANBUL", "istanbul", "***", "spam,", "(ham)", "x\nspam", "", "straße"]


def _fold(jchar, s):
    return "".join(chr(jchar.toLowerCase(jchar.toUpperCase(ord(c)))) for c in s)


def _content(rng):
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.1:
        return ""
    if roll < 0.15:
        return "   "
    text = " ".join(rng.choice(PIECES) for _ in range(rng.randint(1, 6)))
    if rng.random() < 0.3:
        text = " " + text
    if rng.random() < 0.3:
        text = text + "  "
    return text


def make_logs(seed):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 10_000), 400)
    msgs, blocks, words = [], [], []
    for i, s in enumerate(seqs):
        kind = i % 4
        if kind == 0:
            key = rng.choice(NAMES + [None])
            lst = None if rng.random() < 0.1 else [rng.choice(NAMES + [None]) for _ in range(rng.randint(0, 3))]
            blocks.append((s, key, key, lst, None))
            if rng.random() < 0.1:
                blocks.append((s, key, key, lst, None))
        elif kind == 1:
            flag = rng.choice([True, True, False, None])
            words.append((s, rng.choice(WORDS + [None]), flag, None))
        else:
            sender = rng.choice(NAMES + [None]) if rng.random() > 0.05 else None
            receiver = rng.choice(NAMES)
            key = receiver if rng.random() > 0.1 else rng.choice(NAMES + [None])
            msgs.append((s, key, sender, receiver, _content(rng), rng.choice([True, False, None]), None))
    return msgs, blocks, words


def brute_force(jchar, msgs, blocks, words, timing, lift):
    f = lambda s: _fold(jchar, s)
    out = {}
    for s, key, sender, receiver, content, _, _ in msgs:
        counted = (lambda q: q < s) if timing == "as_of" else (lambda q: True)
        blocked = False
        if sender is not None and key is not None:
            for q, k, _, lst, _ in blocks:
                if counted(q) and k == key and lst:
                    if any(u is not None and f(u) == f(sender) for u in lst):
                        blocked = True
        if sender is None or (not blocked and content is None):
            continue
        if blocked:
            out[s] = (True, content)
            continue
        if lift:
            latest = {}
            for q, w, b, _ in sorted(words):
                if counted(q) and w is not None and b is not None:
                    latest[w] = b
            banned = {f(w) for w, b in latest.items() if b and w != ""}
        else:
            banned = {f(w) for q, w, b, _ in words if counted(q) and w is not None and b and w != ""}
        pieces = content.split(" ")
        while pieces and pieces[-1] == "" and len(pieces) > 1:
            pieces.pop()
        if content and not content.strip(" "):
            pieces = []
        out[s] = (False, " ".join("***" if p != "" and f(p) in banned else p for p in pieces))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("timing,lift", [("as_of", False), ("as_of", True), ("snapshot", False), ("snapshot", True)])
def test_random_logs_match_direct_rules(spark, seed, timing, lift):
    msgs, blocks, words = make_logs(seed)
    m = spark.createDataFrame(msgs, MESSAGES)
    b = spark.createDataFrame(blocks, BLOCK_UPDATES)
    w = spark.createDataFrame(words, WORD_UPDATES)
    got = {r.seq: (r.blocked, r.content) for r in moderate(m, b, w, timing, lift).collect()}
    jchar = spark.sparkContext._jvm.java.lang.Character
    want = brute_force(jchar, msgs, blocks, words, timing, lift)
    assert got == want
