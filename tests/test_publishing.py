"""Publishing in a stream and in repeated jobs, and mailboxes."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mutegate.plans import admin
from mutegate.plans.mailboxes import write_mailboxes
from mutegate.sources import tables
from mutegate.streaming.moderation import start
from mutegate.streaming.publishing import PublishStream, read_drafts


@pytest.fixture(scope="module")
def drafts(spark, data_dir):
    return tables.messages(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def limits(spark, data_dir):
    return tables.read_table(spark, f"{data_dir}/sf0.001", "sender_limits")


def _drain(spark, base, checkpoint, stream, files=1):
    start(read_drafts(spark, base + "/landing", files), stream, f"{base}/{checkpoint}").awaitTermination()


@pytest.mark.parametrize("cuts", [(100, 101, 5000), tuple(range(0, 12_000, 1500))])
def test_any_cut_publishes_each_draft_once(spark, drafts, limits, scratch, cuts):
    base = f"{scratch}/publish_{len(cuts)}"
    want = sorted(admin.published_messages(drafts, limits).collect())
    ends = [None, *cuts, None]
    for low, high in zip(ends, ends[1:]):
        part = drafts.where((F.lit(low is None) | (F.col("seq") > (low or 0))) & (F.lit(high is None) | (F.col("seq") <= (high or 0))))
        part.coalesce(1).write.mode("append").parquet(base + "/landing")
    stream = PublishStream(limits, base + "/out", compact_every=2)
    _drain(spark, base, "checkpoint", stream)
    assert sorted(stream.published(spark).collect()) == want
    # The whole run again, as if it had never been, and cut in another way.
    _drain(spark, base, "another", PublishStream(limits, base + "/out"), 3)
    stream(drafts, 0)
    assert sorted(stream.published(spark).collect()) == want


def test_a_part_without_its_commit_is_not_read(spark, drafts, limits, scratch):
    stream = PublishStream(limits, scratch + "/lost")
    lost = admin.published_messages(drafts.where("seq < 500"), limits)
    lost.write.parquet(stream.log + "/upto=499")  # written by a batch that was lost before its commit
    stream(drafts, 0)
    assert sorted(stream.published(spark).collect()) == sorted(admin.published_messages(drafts, limits).collect())


def test_a_repeated_job_appends_once(spark, data_dir, drafts, limits, scratch):
    path = f"{data_dir}/sf0.001"
    jobs = {
        "messages": lambda log: admin.publish_messages_job(spark, drafts, limits, log, "monday"),
        "blocks": lambda log: admin.publish_block_updates_job(spark, tables.read_table(spark, path, "block_requests"), 9, log, "monday"),
        "words": lambda log: admin.publish_word_updates_job(spark, tables.read_table(spark, path, "word_requests"), 9, log, "monday"),
    }
    for name, job in jobs.items():
        log = f"{scratch}/once_{name}"
        first = sorted(r.seq for r in job(log).collect())
        assert sorted(r.seq for r in job(log).collect()) == first
        assert sorted(r.seq for r in spark.read.parquet(log).collect()) == first != []


def test_mailboxes(spark, drafts, scratch):
    receiver = F.when(F.hash("seq") % 40 != 0, F.col("receiver")).alias("receiver")
    inbox = drafts.where("content is not null").select("seq", receiver, "sender", "content")
    found = write_mailboxes(inbox, scratch + "/mail")
    want, boxes = [], defaultdict(int)
    for r in sorted(inbox.collect()):
        if r.receiver is not None:
            boxes[r.receiver] += 1
            want.append((r.receiver, boxes[r.receiver], r.seq, r.sender, r.content))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == want
    apart = spark.read.parquet(scratch + "/mail/without_receiver")
    assert apart.count() == inbox.count() - len(want) > 0

    # Only files whose statistics cover a receiver are opened.
    spans = []
    for path in found.inputFiles():
        meta = pq.ParquetFile(path.removeprefix("file://")).metadata
        spans += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
    opened = [sum(s.min <= name <= s.max for s in spans) for name in boxes]
    assert len(spans) >= 10 and sum(opened) / len(opened) < 0.2 * len(spans)
