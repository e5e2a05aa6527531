"""Rules and records that break a careless job. All messages, rules and
records are made up for the tests."""

from pyspark.sql import functions as F

from mutegate.operators import wire
from mutegate.operators.blocking import block_edges, with_blocked
from mutegate.plans.feedback import feedback_rules
from mutegate.sources.sinks import read_route, write_routed


def test_feedback_settles_chains_of_any_length(spark):
    links = 66
    # Each candidate would be blocked by the rule of the one before it.
    rows = [(i, f"user{i}", f"user{i + 1}", "sender") for i in range(links)]
    rules = feedback_rules(spark.createDataFrame(rows, "seq long, key string, r string, f string"))
    assert {r.since for r in rules.collect()} == set(range(0, links, 2))


def test_malformed_values_are_rejected_and_stop_nothing(spark):
    bad_messages = [
        '{"blocked":"maybe"}', '{"blocked":[1]}', '{"content":5}', '{"content":"x"} trailing',
        '{"content":"x"}{"content":"y"}', '{"content":"x"},{"content":"y"}', '[1]', '{"content":',
    ]
    values = [("new_messages", v) for v in (*bad_messages, '{"content":"x","sender":"a"}')]
    values += [("user_info", '{"blockedUsers":"user2"}'), ("user_info", '{"blockedUsers":["user2"],"userName":"a"}')]
    rows = [(i, t, 0, i, bytearray(b"k"), bytearray(v.encode())) for i, (t, v) in enumerate(values)]
    schema = "seq long, topic string, log_partition int, log_offset long, key binary, value binary"
    parsed = wire.parse_records(spark.createDataFrame(rows, schema)).collect()
    assert {r.seq for r in parsed if r.ok} == {len(bad_messages), len(values) - 1}


def test_rerun_leaves_no_stale_routes(spark, scratch):
    path = f"{scratch}/routes"
    rows = spark.createDataFrame([(1, "blocked"), (2, "delivered")], "seq long, route string")
    write_routed(rows, path)
    write_routed(rows.where("route = 'delivered'"), path)
    assert read_route(spark, path, "blocked", rows.schema).count() == 0
    assert read_route(spark, path, "delivered", rows.schema).count() == 1


def test_blocking_scans_messages_once(spark):
    messages = spark.createDataFrame([(5, "a", "B"), (1, "a", "b"), (6, None, "b"), (7, "a", None)], "seq long, key string, sender string")
    updates = spark.createDataFrame(
        [(2, "a", "a", ["b", "B"], None), (3, "a", "a", ["b"], None)],
        "seq long, key string, user_name string, blocked_users array<string>, sent_at timestamp",
    )
    out = with_blocked(messages, block_edges(updates))
    assert {r.seq: r.blocked for r in out.collect()} == {5: True, 1: False, 6: False, 7: False}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sender#") and plan.count("Join") <= 2


def test_estimates_of_small_keys_stay_within_bounds(spark):
    rows = spark.range(3000 * 15).select((F.col("id") % 3000).alias("key"), F.col("id").cast("string").alias("sender"))
    counts = rows.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("sender", 12)).alias("n"))
    assert counts.where("abs(n - 15) > 0.05 * 15").count() == 0
