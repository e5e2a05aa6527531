"""Every query with an exact answer, compared with its DuckDB reference SQL
on the sf0.01 tables and on the small tables with nulls and repeats."""

import pytest

from mutegate.plans import corpus, jobs, moderate_sql as M, reports, rules, rules_sql as R
from mutegate.plans import admin
from tests.oracle_check import diff, duck_rows, spark_rows

CASES = {
    "moderate": (jobs.moderate_messages, M.MODERATED_AS_OF),
    "moderate_snapshot": (jobs.moderate_messages_snapshot, M.MODERATED_SNAPSHOT),
    "moderate_lift": (jobs.moderate_messages_lift, M.MODERATED_AS_OF_LIFT),
    "moderate_snapshot_lift": (jobs.moderate_messages_snapshot_lift, M.MODERATED_SNAPSHOT_LIFT),
    "moderate_custom_mask": (jobs.moderate_messages_bracket_mask, M.MODERATED_AS_OF_CUSTOM_MASK),
    "mask_unblocked_messages": (jobs.mask_unblocked_messages, M.DELIVERED),
    "read_inbox": (jobs.read_inbox, M.INBOX),
    "moderation_audit": (jobs.moderation_audit, M.AUDIT),
    "reject_invalid_records": (jobs.quarantine_invalid_messages, M.INVALID_MESSAGES),
    "reconcile_counts": (jobs.reconcile_counts, M.RECONCILED_COUNTS),
    "blocked_by_receiver": (reports.blocked_by_receiver, M.RECEIVER_SUMMARY),
    "top_blocked_senders": (reports.top_blocked_senders, M.TOP_BLOCKED_SENDERS),
    "match_banned_tokens": (reports.match_banned_tokens, M.MASKED_PIECES),
    "masked_word_counts": (reports.masked_word_counts, M.MASKED_WORD_COUNTS),
    "count_masked_tokens": (reports.count_masked_tokens, M.MASKS_SEEN),
    "block_edges": (rules.block_edges, R.BLOCK_EDGES),
    "merge_block_lists": (rules.merge_block_lists, R.MERGED_BLOCK_LISTS),
    "upsert_block_lists": (rules.upsert_block_lists, R.MERGED_BLOCK_LISTS),
    "latest_word_flags": (rules.latest_word_flags, R.LATEST_WORD_FLAGS),
    "upsert_word_flags": (rules.upsert_word_flags, R.LATEST_WORD_FLAGS),
    "banned_words": (rules.banned_words, R.BANNED_WORDS),
    "ever_banned_words": (rules.ever_banned_words, R.EVER_BANNED_WORDS),
    "word_flag_history": (rules.word_flag_history, R.WORD_FLAG_HISTORY),
    "block_list_sizes": (reports.block_list_sizes, R.BLOCK_LIST_SIZES),
    "mutual_blocks": (reports.mutual_blocks, R.MUTUAL_BLOCKS),
    "tokenize_messages": (reports.tokenize_messages, R.MESSAGE_PIECES),
    "key_receiver_mismatches": (reports.key_receiver_mismatches, R.ROUTING_MISMATCHES),
    "user_name_variants": (reports.user_name_variants, R.NAME_VARIANTS),
    "invalid_block_entries": (reports.invalid_block_entries, R.BAD_BLOCK_ENTRIES),
    "sender_quota_usage": (admin.sender_quota_usage, R.QUOTA_USAGE),
    "publish_messages": (admin.publish_messages, R.PUBLISHED_MESSAGES),
    "corpus_vocabulary": (corpus.corpus_vocabulary, R.VOCABULARY),
    "unbanned_vocabulary": (corpus.unbanned_vocabulary, R.ALLOWED_VOCABULARY),
    "split_sentences": (corpus.split_sentences, R.SENTENCES),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    fn, sql = CASES[name]
    tables_dir = f"{data_dir}/{folder}"
    got = spark_rows(fn(spark, tables_dir))
    want = duck_rows(tables_dir, sql)
    extra, missing = diff(got, want)
    assert (extra, missing) == ([], []), name
    assert len(got) == len(want)
