"""The inbox drops copies without moving the messages that have none."""

from mutegate.streaming.inbox import without_copies

SENT = "seq long, receiver string, sender string, content string"


def test_only_copies_are_compared(spark):
    rows = [(n, "ann", "bob", f"text {n}") for n in range(20)]
    sent = spark.createDataFrame(rows, SENT)
    assert "Exchange" not in without_copies(sent)._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, without_copies(sent).collect())) == rows
    lost = [(None, "ann", "bob", "no number")]
    twice = sent.unionByName(spark.createDataFrame(rows[5:9] + lost + lost, SENT))
    assert sorted(map(tuple, without_copies(twice).collect()), key=str) == sorted(rows + lost, key=str)
