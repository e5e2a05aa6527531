"""Queries without reference SQL, checked against brute-force Python over the
sf0.01 tables, exact round trips, or the laws they promise."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.operators import blocking, versions, wire
from mutegate.plans import admin, corpus, feedback, reports
from mutegate.plans.moderate import moderate, moderate_routed
from mutegate.sources import tables


def pyfold(spark, values):
    """Fold strings with the library expression (the expected fold)."""
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r.v: r.f for r in df.select("v", fold("v").alias("f")).collect()}


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_block_list_history_brute_force(spark, sf):
    rows = sorted(
        {(r.seq, r.key, r.user_name, tuple(r.blocked_users) if r.blocked_users is not None else None)
         for r in tables.block_updates(spark, sf).collect() if r.key is not None}
    )
    state, want = {}, {}
    for seq, key, name, lst in rows:
        cur = state.setdefault(key, [name, []])
        for u in lst or ():
            if u not in cur[1]:
                cur[1].append(u)
        want[seq] = (key, cur[0], tuple(cur[1]))
    got = {r.seq: (r.key, r.user_name, tuple(r.blocked_users))
           for r in blocking.block_list_history(tables.block_updates(spark, sf)).collect()}
    assert got == want


def test_dictionary_versions_brute_force(spark, sf):
    wu = tables.word_updates(spark, sf)
    rows = sorted({(r.seq, r.word, r.banned) for r in wu.collect() if r.word is not None and r.banned is not None})
    folds = pyfold(spark, [w for _, w, _ in rows])
    seqs = [s for s, _, _ in rows]

    def banned_set(s):
        latest = {}
        for q, w, b in rows:
            if q < s:
                latest[w] = b
        return {folds[w] for w, b in latest.items() if b and w != ""}

    # Expected versions: change points among the rule seqs.
    want, prev = [], set()
    for s in seqs:
        after = banned_set(s + 1)
        if after != prev:
            want.append((s, tuple(sorted(after))))
            prev = after
    got = sorted((r.lo, tuple(r.words)) for r in versions.dictionary_versions(wu).collect())
    assert got == want
    his = {r.lo: r.hi for r in versions.dictionary_versions(wu).collect()}
    los = [lo for lo, _ in want]
    assert [his[lo] for lo in los] == los[1:] + [None]


def test_auto_block_brute_force(spark, sf):
    msgs, bu, wu = tables.messages(spark, sf), tables.block_updates(spark, sf), tables.word_updates(spark, sf)
    # More messages without content, so that feedback meets some of them.
    content = F.when(F.col("seq") % 5 == 0, F.lit(None)).otherwise(F.col("content"))
    routed = moderate_routed(msgs.withColumn("content", content), bu, wu)
    base = sorted(routed.where("sender is not null").select("seq", "key", "sender", "receiver", "content", "blocked").collect())
    folds = pyfold(spark, [r.sender for r in base])
    rules = {}
    want = {}
    for r in base:
        f = folds[r.sender]
        auto = (r.key, f) in rules and rules[(r.key, f)] < r.seq
        blocked = r.blocked or auto
        if blocked or r.content is not None:
            want[r.seq] = blocked
        if not blocked and r.receiver is not None and r.content is not None:
            pieces = r.content.rstrip(" ").split(" ") if r.content.strip(" ") or r.content == "" else []
            if sum(1 for p in pieces if p == "***") > 2:
                rules.setdefault((r.receiver, f), r.seq)
    out, _records = feedback.moderate_auto_routed(routed)
    valid = out.where("route != 'invalid'").collect()
    assert {r.seq: r.blocked for r in valid} == want
    assert all(r.reason is None for r in valid)


def test_auto_block_reaches_messages_without_content(spark):
    # Messages made up for this test.
    rows = [
        (1, "user1", "user2", "user1", "*** *** ***", "delivered", None),
        (2, "user1", "USER2", "user1", None, "invalid", "null_content"),
        (3, "user1", None, "user1", None, "invalid", "null_sender"),
        (4, "user1", "user3", "user1", None, "invalid", "null_content"),
    ]
    routed = spark.createDataFrame(rows, "seq long, key string, sender string, receiver string, content string, route string, reason string")
    routed = routed.select("*", F.lit(False).alias("blocked"), F.col("content").alias("content_before"), F.lit(0).alias("masks"))
    out, records = feedback.moderate_auto_routed(routed)
    assert {(r.seq, r.route, r.reason, r.blocked) for r in out.collect()} == {
        (1, "delivered", None, False),
        (2, "blocked", None, True),
        (3, "invalid", "null_sender", False),
        (4, "invalid", "null_content", False),
    }
    assert [r.source_seq for r in records.collect()] == [1]


def test_auto_block_off_changes_nothing_without_qualifiers(spark):
    from tests.fixtures import frames

    msgs, blocks, words = frames(spark)
    msgs = msgs.where("seq != 31")
    routed = moderate_routed(msgs, blocks, words)
    out, records = feedback.moderate_auto_routed(routed)
    assert records.count() == 0
    assert sorted(out.select("seq", "blocked", "content").collect()) == sorted(routed.select("seq", "blocked", "content").collect())


def test_wire_round_trips(spark, sf):
    msgs = tables.messages(spark, sf).drop("sent_at")
    enc = wire.encode_messages(msgs).select(
        "seq", F.lit("new_messages").alias("topic"), F.lit(0).alias("log_partition"),
        F.col("seq").alias("log_offset"), F.lit(None).cast("timestamp").alias("ts"), "key", "value")
    dec = wire.decode_messages(enc)
    want = msgs.withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    assert sorted(dec.collect()) == sorted(want.select(*dec.columns).collect())

    bu = tables.block_updates(spark, sf).drop("sent_at")
    enc = wire.encode_block_updates(bu).select(
        "seq", F.lit("user_info").alias("topic"), F.lit(0).alias("log_partition"),
        F.col("seq").alias("log_offset"), F.lit(None).cast("timestamp").alias("ts"), "key", "value")
    assert sorted(tuple(r) for r in wire.decode_block_updates(enc).collect()) == sorted(
        tuple(r) for r in bu.select("seq", "key", "user_name", "blocked_users").collect())

    wu = tables.word_updates(spark, sf).drop("sent_at")
    enc = wire.encode_word_updates(wu).select(
        "seq", F.lit("cenz_words").alias("topic"), F.lit(0).alias("log_partition"),
        F.col("seq").alias("log_offset"), F.lit(None).cast("timestamp").alias("ts"), "key", "value")
    assert sorted(wire.decode_word_updates(enc).collect()) == sorted(wu.where("banned IS NOT NULL").collect())


def test_encoded_message_format(spark):
    df = spark.createDataFrame([(1, "user2", "user1", "user2", "hi", None)], "seq long, key string, sender string, receiver string, content string, blocked boolean")
    r = wire.encode_messages(df).first()
    assert bytes(r.value) == b'{"content":"hi","receiver":"user2","sender":"user1","blocked":false}'
    assert bytes(r.key) == b"user2"


def test_bad_records_are_quarantined(spark):
    # Made-up raw records for the test: broken JSON, wrong types, bad flags.
    rows = [
        (1, "new_messages", 0, 0, b"user2", b"{oops"),
        (2, "new_messages", 0, 1, b"user2", b'{"content":"x","blocked":"true"}'),
        (3, "new_messages", 0, 2, None, b'{"content":"x","sender":"a","extra":1}'),
        (4, "cenz_words", 0, 0, b"w", b"\x02"),
        (5, "cenz_words", 0, 1, b"w", b""),
        (6, "cenz_words", 0, 2, b"w", None),
        (7, "user_info", 0, 0, b"u", b'{"userName":"u","blockedUsers":[1]}'),
        (8, "user_info", 0, 1, b"u", b'{"userName":"u","blockedUsers":["a",null]}'),
        (9, "new_messages", 0, 3, b"k", b'{"content":5}'),
    ]
    raw = spark.createDataFrame(
        [(s, t, p, o, None, k, v) for s, t, p, o, k, v in rows], tables.WIRE_RECORDS)
    q = {r.seq: r.reason for r in wire.quarantine(raw).collect()}
    assert q == {1: "bad_json", 2: "bad_json", 4: "bad_flag", 5: "bad_flag", 7: "bad_json", 9: "bad_json"}
    assert [r.seq for r in wire.decode_messages(raw).collect()] == [3]
    assert [(r.seq, r.blocked_users) for r in wire.decode_block_updates(raw).collect()] == [(8, ["a", None])]
    assert wire.decode_word_updates(raw).count() == 0


def test_dedupe_and_health_brute_force(spark, sf):
    raw = tables.read_table(spark, sf, "wire_records")
    rows = raw.collect()
    by_part = defaultdict(list)
    for r in rows:
        by_part[(r.topic, r.log_partition)].append(r)
    keep = set()
    for recs in by_part.values():
        recs.sort(key=lambda r: r.log_offset)
        prev = None
        for r in recs:
            if prev is None or (r.key, r.value) != (prev.key, prev.value):
                keep.add(r.seq)
            prev = r
    assert {r.seq for r in wire.drop_retries(raw).collect()} == keep
    health = {(r.topic, r.log_partition): r for r in wire.log_health(raw).collect()}
    for k, recs in by_part.items():
        offs = [r.log_offset for r in recs]
        h = health[k]
        assert h.records == len(recs)
        assert h.null_values == sum(r.value is None for r in recs)
        assert h.gaps == max(offs) - min(offs) + 1 - len(set(offs))


def test_approximate_counts_within_bounds(spark, sf):
    est = {r.key: r.senders for r in reports.approx_distinct_senders_by_receiver(spark, sf).collect()}
    exact = {r.key: r.n for r in tables.messages(spark, sf).where("key IS NOT NULL").groupBy("key")
             .agg(F.countDistinct("sender").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    words = corpus.approx_vocabulary_size(spark, sf).first().words
    n = corpus.corpus_vocabulary(spark, sf).count()
    assert abs(words - n) <= 0.02 * n


def test_word_rule_changes_brute_force(spark, sf):
    req = tables.read_table(spark, sf, "word_requests").collect()
    folds = pyfold(spark, [r.word for r in req if r.word is not None])
    want = set()
    batches = defaultdict(list)
    for r in req:
        if r.word is not None:
            batches[r.batch_id].append(r)
    for b, rs in batches.items():
        first = {}
        for r in sorted(rs, key=lambda r: r.request_id):
            first.setdefault((r.word, r.ban), r.request_id)
        bans = sorted([w for (w, ban) in first if ban], key=lambda w: first[(w, True)])
        ban_folds = {folds[w] for w in bans}
        lifts = sorted([w for (w, ban) in first if not ban and folds[w] not in ban_folds], key=lambda w: first[(w, False)])
        for i, w in enumerate(bans + lifts):
            want.add((b, w, i < len(bans), i))
    got = {tuple(r) for r in admin.word_rule_changes(tables.read_table(spark, sf, "word_requests")).collect()}
    assert got == want
    pub = admin.publish_word_updates(spark, sf).collect()
    top = tables.word_updates(spark, sf).agg(F.max("seq")).first()[0]
    order = sorted(pub, key=lambda r: r.seq)
    assert all(r.seq > top for r in pub)
    assert [(r.batch_id, r.word) for r in order] == [(b, w) for b, w, _, _ in sorted(want, key=lambda x: (x[0], x[3]))]


def test_publish_block_updates_brute_force(spark, sf):
    req = tables.read_table(spark, sf, "block_requests").collect()
    names = [r.owner for r in req if r.owner] + [r.target for r in req if r.target]
    folds = pyfold(spark, names)
    want = defaultdict(set)
    for r in req:
        if r.owner is None:
            continue
        want[r.owner]
        if r.target is not None and folds[r.target] != folds[r.owner]:
            want[r.owner].add(r.target)
    got = {r.key: r.blocked_users for r in admin.publish_block_updates(spark, sf).collect()}
    assert got == {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in want.items()}


def test_differences_are_consistent(spark, sf):
    diffs = reports.asof_snapshot_differences(spark, sf).collect()
    assert all(r.asof_blocked != r.snapshot_blocked or r.asof_content != r.snapshot_content for r in diffs)
    lift = reports.lift_differences(spark, sf).collect()
    for r in lift:
        a, b = r.content.split(" "), r.lift_content.split(" ")
        assert len(a) == len(b)
        assert all(x == "***" for x, y in zip(a, b) if x != y)


def test_ingest_equals_moderation_of_decoded_logs(spark, sf, scratch):
    from mutegate.plans.wire import DECODED_COLUMNS, ingest_raw_log

    raw = tables.read_table(spark, sf, "wire_records")
    out = scratch + "/ingest"
    got = ingest_raw_log(spark, raw, out)
    want = moderate(wire.decode_messages(raw), wire.decode_block_updates(raw), wire.decode_word_updates(raw))
    assert sorted(got.collect()) == sorted(want.select(*DECODED_COLUMNS).collect())
    encoded = spark.read.parquet(out + "/encoded")
    as_records = encoded.select(
        "seq", F.lit("new_messages").alias("topic"), F.lit(0).alias("log_partition"),
        F.col("seq").alias("log_offset"), F.lit(None).cast("timestamp").alias("ts"), "key", "value")
    decoded = {r.seq: r for r in wire.decode_messages(as_records).collect()}
    routes = {r.seq: r.route for r in encoded.select("seq", "route").collect()}
    for r in got.collect():
        d = decoded[r.seq]
        assert (d.key, d.sender, d.receiver, d.content) == (r.key, r.sender, r.receiver, r.content)
        assert routes[r.seq] == ("blocked" if r.blocked else "delivered")
    q = spark.read.parquet(out + "/quarantine")
    assert q.where("reason IN ('bad_json', 'bad_flag')").count() == wire.quarantine(raw).count()


def test_with_next_on_a_hot_group(spark):
    import random

    from mutegate.operators.ordering import with_next

    # Made-up rows: one group holding almost everything, repeats, and a sparse group.
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 10**6)) for _ in range(3000)] + [("cold", rng.randint(0, 10**6)) for _ in range(20)]
    rows += rows[:50]
    got = {(r.g, r.s): r.n for r in with_next(spark.createDataFrame(rows, "g string, s long"), ["g"], "s", "n").collect()}
    groups = defaultdict(set)
    for g, s in rows:
        groups[g].add(s)
    assert got == {(g, s): min((t for t in groups[g] if t > s), default=None) for g, s in rows}


def test_audit_totals_match_rows(spark, sf, scratch):
    from mutegate.plans.jobs import run_audit

    rows, totals = run_audit(spark, sf, scratch + "/audit")
    counts = {r.outcome: r.n for r in rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert totals["messages"] == sum(counts.values())
    for outcome in ("blocked", "masked", "clean"):
        assert totals[outcome] == counts.get(outcome, 0)
    stored = spark.read.parquet(scratch + "/audit/totals").first()
    assert stored["messages"] == totals["messages"]


def test_decode_jobs_write_quarantine(spark, sf):
    from mutegate.plans import wire as wire_jobs

    raw = tables.read_table(spark, sf, "wire_records")
    for topic, decode in (("new_messages", wire.decode_messages), ("user_info", wire.decode_block_updates), ("cenz_words", wire.decode_word_updates)):
        out = wire_jobs.work_dir(spark, "decode_test")
        got = wire_jobs.decode_topic(spark, raw, topic, out)
        assert sorted(got.collect()) == sorted(decode(raw).collect())
        q = spark.read.parquet(out + "/quarantine")
        assert sorted(r.seq for r in q.collect()) == sorted(r.seq for r in wire.quarantine(raw).where(F.col("topic") == topic).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_difference_reports_equal_two_separate_runs(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    msgs, bu, wu = tables.messages(spark, d), tables.block_updates(spark, d), tables.word_updates(spark, d)
    asof = {r.seq: (r.blocked, r.content) for r in moderate(msgs, bu, wu, "as_of").collect()}
    snap = {r.seq: (r.blocked, r.content) for r in moderate(msgs, bu, wu, "snapshot").collect()}
    lift = {r.seq: (r.blocked, r.content) for r in moderate(msgs, bu, wu, "as_of", lift=True).collect()}
    want = {s: (*asof[s], *snap[s]) for s in asof.keys() & snap.keys() if asof[s] != snap[s]}
    got = {r.seq: (r.asof_blocked, r.asof_content, r.snapshot_blocked, r.snapshot_content)
           for r in reports.asof_snapshot_differences(spark, d).collect()}
    assert got == {s: (a, b, c, e) for s, (a, b, c, e) in want.items()}
    want_lift = {s: (asof[s][1], lift[s][1]) for s in asof.keys() & lift.keys()
                 if not asof[s][0] and not lift[s][0] and asof[s][1] != lift[s][1]}
    got_lift = {r.seq: (r.content, r.lift_content) for r in reports.lift_differences(spark, d).collect()}
    assert got_lift == want_lift


def test_with_running_on_a_hot_group(spark):
    import random

    from mutegate.operators.ordering import with_running

    # Made-up rows: one group holding almost everything, with unique order keys.
    rng = random.Random(5)
    keys = rng.sample(range(10**6), 3100)
    rows = [("hot" if i < 3000 else "cold", k, rng.randint(0, 100)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    mx = {(r.g, r.k): r.m for r in with_running(df, ["g"], ["k"], "v", "max", "m", include_current=False).collect()}
    sm = {(r.g, r.k): r.s for r in with_running(df, ["g"], ["k"], "v", "sum", "s", include_current=True).collect()}
    for g in ("hot", "cold"):
        seq = sorted((k, v) for gg, k, v in rows if gg == g)
        best, total = None, 0
        for k, v in seq:
            assert mx[(g, k)] == best
            total += v
            assert sm[(g, k)] == total
            best = v if best is None else max(best, v)


def test_block_list_history_hot_owner(spark):
    import random

    from mutegate.sources.tables import BLOCK_UPDATES

    # Made-up log: one owner with most of the updates, replays, null names and elements.
    rng = random.Random(11)
    seqs = rng.sample(range(1, 10**7), 1500)
    rows = []
    for i, s in enumerate(seqs):
        key = "hot" if i % 10 else "cold"
        lst = None if rng.random() < 0.05 else [rng.choice(["a", "B", "b", None, "c", " a"]) for _ in range(rng.randint(0, 3))]
        name = None if rng.random() < 0.1 else f"n{i}"
        rows.append((s, key, name, lst, None))
    rows += rows[:40]
    df = spark.createDataFrame(rows, BLOCK_UPDATES)
    got = {r.seq: (r.key, r.user_name, tuple(r.blocked_users)) for r in blocking.block_list_history(df).collect()}
    state, want = {}, {}
    for s, key, name, lst, _ in sorted(set((r[0], r[1], r[2], tuple(r[3]) if r[3] is not None else None, None) for r in rows)):
        cur = state.setdefault(key, [name, []])
        for u in lst or ():
            if u not in cur[1]:
                cur[1].append(u)
        want[s] = (key, cur[0], tuple(cur[1]))
    assert got == want


def test_drop_retries_on_a_gapped_log(spark):
    import random

    # Made-up raw records: sparse offsets (many gaps), repeats, null keys and values.
    rng = random.Random(9)
    rows, seq = [], 0
    for part in range(2):
        offsets = sorted(rng.sample(range(5000), 1500))
        for off in offsets:
            seq += 1
            key = rng.choice([b"a", b"b", None])
            value = rng.choice([b"1", b"2", None])
            rows.append((seq, "cenz_words", part, off, None, key, value))
    raw = spark.createDataFrame(rows, tables.WIRE_RECORDS)
    keep = set()
    for part in range(2):
        prev = None
        for r in sorted((r for r in rows if r[2] == part), key=lambda r: r[3]):
            if prev is None or (r[5], r[6]) != (prev[5], prev[6]):
                keep.add(r[0])
            prev = r
    assert {r.seq for r in wire.drop_retries(raw).collect()} == keep
