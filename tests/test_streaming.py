"""Stream equals batch: the moderation stream over files landed in seq order,
stopped midway, with its last batch replayed, then finished, gives exactly
the batch result; rule-table streams end equal to the batch folds."""

import pytest
from pyspark.sql import functions as F

from mutegate.operators.blocking import merge_block_lists
from mutegate.operators.words import latest_word_flags
from mutegate.plans.moderate import moderate, moderate_routed
from mutegate.plans.wire import ingest_raw_log
from mutegate.sources import tables
from mutegate.streaming import events as ev
from mutegate.streaming.inbox import InboxStream, read_delivered_stream
from mutegate.streaming.moderation import ModerationStream, read_counters, read_feedback_records, read_sink, start
from mutegate.streaming.rule_tables import RuleTableStream
from mutegate.streaming.wire_ingest import WireIngestStream, read_wire_stream

COLS = ["seq", "key", "sender", "receiver", "content", "blocked"]


def _land(df, path, cuts):
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(path)


def _cuts(df, n):
    return [int(x) for x in df.approxQuantile("seq", [i / n for i in range(1, n)], 0.001)]


def _drain(spark, path, handler, ckpt):
    q = start(ev.read_events(spark, path, max_files_per_trigger=1), handler, ckpt)
    q.awaitTermination()
    assert q.exception() is None


def _forget_last_commit(spark, ckpt):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(ckpt + "/commits")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit()]
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{ckpt}/commits/{max(ids)}"), False)


@pytest.mark.parametrize("compact_every,lift", [(16, False), (2, False), (2, True)])
def test_stream_equals_batch_across_restart(spark, data_dir, scratch, compact_every, lift):
    d = f"{data_dir}/sf0.001"
    msgs, bu, wu = tables.messages(spark, d), tables.block_updates(spark, d), tables.word_updates(spark, d)
    evs = ev.tag_events(msgs, bu, wu)
    cuts = _cuts(evs, 5)
    base = f"{scratch}/stream_restart_{compact_every}_{lift}"
    _land(evs.where(F.col("seq") <= cuts[1]), base + "/landing", cuts[:1])
    handler = ModerationStream(base + "/state", base + "/out", compact_every=compact_every, lift=lift)
    _drain(spark, base + "/landing", handler, base + "/ckpt")
    _forget_last_commit(spark, base + "/ckpt")
    _land(evs.where(F.col("seq") > cuts[1]), base + "/landing", cuts[2:])
    handler = ModerationStream(base + "/state", base + "/out", compact_every=compact_every, lift=lift)
    _drain(spark, base + "/landing", handler, base + "/ckpt")

    got = read_sink(spark, base + "/out", "blocked").unionByName(read_sink(spark, base + "/out", "delivered"))
    got_rows = got.select(*COLS).collect()
    want_rows = moderate(msgs, bu, wu, lift=lift).select(*COLS).collect()
    assert len(got_rows) == len({r.seq for r in got_rows})
    assert sorted(got_rows) == sorted(want_rows)
    c = read_counters(spark, base + "/out").first()
    assert c.expected == msgs.count()


@pytest.mark.parametrize("compact_every", [16, 2])
def test_rule_table_streams_equal_folds(spark, data_dir, scratch, compact_every):
    d = f"{data_dir}/sf0.001"
    bu, wu = tables.block_updates(spark, d), tables.word_updates(spark, d)
    for kind, rows, fold_fn in (("block", ev.tag_events(None, bu, None), merge_block_lists),
                                ("word", ev.tag_events(None, None, wu), latest_word_flags)):
        base = f"{scratch}/rule_{kind}_{compact_every}"
        _land(rows, base + "/landing", _cuts(rows, 5))
        handler = RuleTableStream(base + "/table", kind, compact_every=compact_every)
        _drain(spark, base + "/landing", handler, base + "/ckpt")
        src = bu if kind == "block" else wu
        got = handler.current(spark)
        want = fold_fn(src).select(*got.columns)
        assert sorted(got.collect()) == sorted(want.collect())


def _drain_parts(spark, rows, cuts, base, read, handler):
    """Land each seq range and drain it before the next one lands."""
    for lo, hi in zip([None, *cuts], [*cuts, None]):
        part = rows if lo is None else rows.where(F.col("seq") > lo)
        part = part if hi is None else part.where(F.col("seq") <= hi)
        part.write.mode("append").parquet(base + "/landing")
        q = start(read(spark, base + "/landing"), handler, base + "/ckpt")
        q.awaitTermination()
        assert q.exception() is None


@pytest.mark.parametrize("parts", [2, 3])
def test_stages_and_inbox_equal_batch(spark, data_dir, scratch, parts):
    d = f"{data_dir}/sf0.001"
    msgs, bu, wu = tables.messages(spark, d), tables.block_updates(spark, d), tables.word_updates(spark, d)
    want = moderate_routed(msgs, bu, wu)
    delivered = sorted(want.where("route = 'delivered'").select(*COLS).collect())

    base = f"{scratch}/block_stage_{parts}"
    rows = ev.tag_events(msgs, bu, None)
    handler = ModerationStream(base + "/state", base + "/out", stage="block")
    _drain_parts(spark, rows, _cuts(rows, parts), base, ev.read_events, handler)
    blocked = read_sink(spark, base + "/out", "blocked").select(*COLS)
    unblocked = read_sink(spark, base + "/out", "unblocked")
    assert sorted(blocked.collect()) == sorted(want.where("route = 'blocked'").select(*COLS).collect())

    base = f"{scratch}/mask_stage_{parts}"
    rows = ev.tag_events(unblocked.select(*msgs.columns), None, wu)
    handler = ModerationStream(base + "/state", base + "/out", stage="mask")
    _drain_parts(spark, rows, _cuts(rows, parts), base, ev.read_events, handler)
    assert sorted(read_sink(spark, base + "/out", "delivered").select(*COLS).collect()) == delivered

    inbox = InboxStream(base + "/inbox")
    q = start(read_delivered_stream(spark, base + "/out"), inbox, base + "/inbox_ckpt")
    q.awaitTermination()
    got = {(r.seq, r.receiver, r.sender, r.content) for r in inbox.read(spark).collect()}
    assert got == {(r.seq, r.receiver, r.sender, r.content) for r in delivered}


@pytest.mark.parametrize("parts", [2, 3])
def test_raw_log_stream_equals_batch_ingest(spark, data_dir, scratch, parts):
    raw = tables.read_table(spark, f"{data_dir}/sf0.001", "wire_records")
    base = f"{scratch}/raw_stream_{parts}"
    handler = WireIngestStream(base + "/state", base + "/out")
    _drain_parts(spark, raw, _cuts(raw, parts), base, read_wire_stream, handler)
    ingest_raw_log(spark, raw, base + "/batch")
    cols = ["seq", "key", "value", "route"]
    got = spark.read.parquet(base + "/out/encoded").select(*cols)
    assert sorted(got.collect(), key=lambda r: r.seq) == sorted(
        spark.read.parquet(base + "/batch/encoded").select(*cols).collect(), key=lambda r: r.seq
    )


def test_feedback_counts_from_the_next_batch(spark, scratch):
    # Messages made up for this test: the first makes user1 block user2.
    rows = [
        (1, "user1", "user2", "user1", "*** *** ***", False, None),
        (2, "user1", "user2", "user1", "same batch", False, None),
        (3, "user1", "USER2", "user1", "next batch", False, None),
    ]
    events = ev.tag_events(spark.createDataFrame(rows, tables.MESSAGES), None, None)
    base = scratch + "/feedback"
    handler = ModerationStream(base + "/state", base + "/out", auto_block=True)
    _drain_parts(spark, events, [2], base, ev.read_events, handler)
    assert [r.seq for r in read_sink(spark, base + "/out", "blocked").collect()] == [3]
    records = read_feedback_records(spark, base + "/out").collect()
    assert [(r.source_seq, r.key, r.blocked_users) for r in records] == [(1, "user1", ["user2"])]
