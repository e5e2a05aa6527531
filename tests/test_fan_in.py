"""Senders per receiver, day and week, from merged sketches against exact sets."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from mutegate.sources import tables
from mutegate.streaming.fan_in import FanInStream


def test_any_cut_keeps_the_figures_within_bounds(spark, data_dir, scratch):
    messages = tables.messages(spark, f"{data_dir}/sf0.01")
    senders = defaultdict(set)
    for r in messages.where("key is not null and sender is not null").select("key", F.to_date("sent_at").alias("day"), "sender").collect():
        senders[r.key, r.day].add(r.sender)
    weeks = {
        (key, day): set().union(*(senders.get((key, day - dt.timedelta(n)), ()) for n in range(7))) for key, day in senders
    }
    stream = FanInStream(scratch + "/fan_in", fold_every=2)
    for n in range(5):  # parts in no order of time, and every other batch repeated
        for _ in range(1 + n % 2):
            stream(messages.where(F.pmod(F.hash("seq"), F.lit(5)) == n), n)
    found = {(r.key, r.day): r for r in stream.current(spark).collect()}
    assert found.keys() == senders.keys()
    assert all(abs(r.day_senders / len(senders[k]) - 1) < 0.05 for k, r in found.items())
    assert all(abs(r.week_senders / len(weeks[k]) - 1) < 0.05 for k, r in found.items())
