import pytest
from pyspark.sql import functions as F

from mutegate.operators.blocking import block_edges, merge_block_lists
from mutegate.operators.words import banned_words, ever_banned_words, latest_word_flags
from mutegate.plans.feedback import auto_block_records
from mutegate.plans.moderate import moderate, moderate_routed
from tests.fixtures import EXPECTED, MESSAGE_ROWS, MODES, frames


@pytest.mark.parametrize("mode_index", range(4))
def test_golden_rows_every_mode(spark, mode_index):
    timing, lift = MODES[mode_index]
    msgs, blocks, words = frames(spark)
    got = {r.seq: r for r in moderate(msgs, blocks, words, timing, lift).collect()}
    assert set(got) == set(EXPECTED)
    originals = {r[0]: r[4] for r in MESSAGE_ROWS}
    for seq, modes in EXPECTED.items():
        want = modes[mode_index]
        row = got[seq]
        if want is None:
            assert row.blocked is True, seq
            assert row.content == originals[seq], seq
        else:
            assert row.blocked is False, seq
            assert row.content == want, seq


def test_merged_list_keeps_first_name_and_first_occurrences(spark):
    _, blocks, _ = frames(spark)
    rows = {r.key: r for r in merge_block_lists(blocks).collect()}
    assert rows["user1"].user_name == "user1"
    assert rows["user1"].blocked_users == ["user2", "user4", "User2"]
    assert rows["user1"].last_seq == 20
    assert rows["user3"].blocked_users == ["USER1", "user1", None]
    assert rows["user5"].blocked_users == []


def test_word_sets(spark):
    _, _, words = frames(spark)
    assert {r.word for r in banned_words(words).collect()} == {"Kafka", "topic", "Go"}
    assert {r.word for r in ever_banned_words(words).collect()} == {"Kafka", "topic", "Go", "данных"}
    flags = {r.word: (r.banned, r.seq) for r in latest_word_flags(words).collect()}
    assert flags["kafka"] == (False, 22) and flags["Kafka"] == (True, 5)


def test_edges_fold_and_dedupe(spark):
    _, blocks, _ = frames(spark)
    edges = {(r.key, r.blocked): r.since for r in block_edges(blocks).collect()}
    assert edges[("user3", "user1")] == 3
    assert edges[("user1", "user2")] == 1
    assert ("user5", None) not in edges


def test_auto_block_records_default_mode(spark):
    msgs, blocks, words = frames(spark)
    recs = auto_block_records(moderate_routed(msgs, blocks, words)).collect()
    assert [(r.source_seq, r.key, r.blocked_users) for r in recs] == [(31, "user2", ["user3"])]


def test_invalid_rows_are_quarantined(spark):
    from mutegate.sources.tables import MESSAGES

    msgs = spark.createDataFrame(
        [
            (1, "a", None, "a", "x", False, None),
            (2, "a", "b", "a", None, False, None),
            (3, "a", "b", "a", "", None, None),
        ],
        MESSAGES,
    )
    _, blocks, words = frames(spark)
    routed = moderate_routed(msgs, blocks, words)
    reasons = {r.seq: r.reason for r in routed.collect()}
    assert reasons == {1: "null_sender", 2: "null_content", 3: None}


def test_fail_mode_stops_on_invalid(spark, scratch):
    from mutegate.plans.jobs import run_moderation
    from mutegate.sources.tables import MESSAGES

    msgs = spark.createDataFrame([(1, "a", None, "a", "x", False, None)], MESSAGES)
    _, blocks, words = frames(spark)
    with pytest.raises(Exception):
        run_moderation(spark, msgs, blocks, words, scratch + "/fail")
    run = run_moderation(spark, msgs, blocks, words, scratch + "/divert", on_error="divert")
    assert run.table(spark, "invalid").select("seq", "reason").collect()[0].reason == "null_sender"


def test_custom_mask_only_changes_masks(spark):
    msgs, blocks, words = frames(spark)
    a = {r.seq: r.content for r in moderate(msgs, blocks, words).collect()}
    b = {r.seq: r.content for r in moderate(msgs, blocks, words, mask="[X]").collect()}
    assert {k: v.replace("***", "[X]") for k, v in a.items()} == b
    with pytest.raises(ValueError):
        moderate(msgs, blocks, words, mask="a b")


def test_masking_is_idempotent(spark):
    from mutegate.operators.masking import mask_messages
    from mutegate.operators.words import mask_rules

    msgs, _, words = frames(spark)
    live = msgs.where(F.col("content").isNotNull())
    rules = mask_rules(words, "snapshot")
    once = mask_messages(live, rules)
    twice = mask_messages(once, rules)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_invalid_messages_lists_reasons(spark):
    from mutegate.plans.moderate import invalid_messages
    from mutegate.sources.tables import MESSAGES

    msgs = spark.createDataFrame(
        [(1, "a", None, "a", "x", False, None), (2, "a", "b", "a", None, False, None), (3, "a", "b", "a", "ok", None, None)],
        MESSAGES,
    )
    _, blocks, words = frames(spark)
    got = sorted(tuple(r) for r in invalid_messages(moderate_routed(msgs, blocks, words)).collect())
    assert got == [(1, "null_sender"), (2, "null_content")]


def test_logs_in_json_moderate_like_parquet(spark, data_dir, scratch):
    from mutegate.sources import tables

    d = f"{data_dir}/sf0.001"
    logs = {}
    for name in ("chat_messages", "block_updates", "word_updates"):
        path = f"{scratch}/json/{name}"
        tables.read_table(spark, d, name).write.mode("overwrite").json(path)
        logs[name] = tables.read_log(spark, name, path, fmt="json")
    from_json = moderate(logs["chat_messages"], logs["block_updates"], logs["word_updates"])
    from_parquet = moderate(tables.messages(spark, d), tables.block_updates(spark, d), tables.word_updates(spark, d))
    cols = ["seq", "key", "sender", "receiver", "content", "blocked"]
    assert sorted(from_json.select(*cols).collect()) == sorted(from_parquet.select(*cols).collect())
