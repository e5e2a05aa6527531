"""Reference SQL (DuckDB dialect) for the rule tables, the reports over them
and the corpus and sender jobs; tests compare the Spark jobs with these."""

from __future__ import annotations

from mutegate.functions.casefold import fold_sql as _f

# Case-folded block edges (key, blocked, since).
BLOCK_EDGES = f"""SELECT key, {_f('u')} AS blocked, min(seq) AS since
FROM (SELECT key, seq, unnest(blocked_users) AS u FROM block_updates WHERE key IS NOT NULL) x
WHERE u IS NOT NULL GROUP BY 1, 2"""

# One merged block list per owner key.
MERGED_BLOCK_LISTS = """WITH r AS (
  SELECT DISTINCT seq, key, user_name, blocked_users FROM block_updates WHERE key IS NOT NULL
), heads AS (
  SELECT key, arg_min_null(user_name, seq) AS user_name, max(seq) AS last_seq FROM r GROUP BY key
), e AS (
  SELECT key, seq, unnest(blocked_users) AS u, unnest(range(len(blocked_users))) AS pos FROM r
), firsts AS (
  SELECT key, u, seq, pos, row_number() OVER (PARTITION BY key, u ORDER BY seq, pos) AS rn FROM e
), lists AS (
  SELECT key, list(u ORDER BY seq, pos) AS l FROM firsts WHERE rn = 1 GROUP BY key
)
SELECT h.key, h.user_name, coalesce(l.l, CAST([] AS VARCHAR[])) AS blocked_users, h.last_seq
FROM heads h LEFT JOIN lists l USING (key)"""

# Current flag of each exact word.
LATEST_WORD_FLAGS = """SELECT word, arg_max(banned, seq) AS banned, max(seq) AS seq
FROM word_updates WHERE word IS NOT NULL AND banned IS NOT NULL GROUP BY word"""

# Exact words whose latest flag bans them.
BANNED_WORDS = f"SELECT word, seq AS since FROM ({LATEST_WORD_FLAGS}) WHERE banned"

# Every exact word banned at least once.
EVER_BANNED_WORDS = """SELECT word, min(seq) AS since FROM word_updates
WHERE banned AND word IS NOT NULL GROUP BY word"""

# Each flag change with the next change of the same exact word.
WORD_FLAG_HISTORY = """WITH f AS (
  SELECT DISTINCT seq, word, banned FROM word_updates WHERE word IS NOT NULL AND banned IS NOT NULL
)
SELECT seq, word, banned, (SELECT min(g.seq) FROM f g WHERE g.word = f.word AND g.seq > f.seq) AS next_seq
FROM f"""

# Stored size, effective size and self-block flag of each merged list.
BLOCK_LIST_SIZES = f"""WITH m AS ({MERGED_BLOCK_LISTS})
SELECT key, CAST(len(blocked_users) AS INTEGER) AS stored,
       CAST(len(list_distinct(list_transform(list_filter(blocked_users, lambda u: u IS NOT NULL), lambda u: {_f('u')}))) AS INTEGER) AS effective,
       coalesce(list_contains(list_transform(list_filter(blocked_users, lambda u: u IS NOT NULL), lambda u: {_f('u')}), {_f('key')}), false) AS self
FROM m"""

# Pairs of keys that block each other.
MUTUAL_BLOCKS = f"""WITH e AS ({BLOCK_EDGES})
SELECT a.key AS user_a, b.key AS user_b, greatest(a.since, b.since) AS since
FROM e a JOIN e b ON a.blocked = {_f('b.key')} AND b.blocked = {_f('a.key')}
WHERE a.key < b.key"""

# Space-delimited pieces of every message.
MESSAGE_PIECES = """WITH s AS (
  SELECT seq, CASE WHEN content = '' THEN ['']
                   WHEN rtrim(content, ' ') = '' THEN CAST([] AS VARCHAR[])
                   ELSE string_split(rtrim(content, ' '), ' ') END AS p
  FROM chat_messages WHERE content IS NOT NULL
)
SELECT seq, CAST(unnest(range(len(p))) AS INTEGER) AS pos, unnest(p) AS token FROM s"""

# Messages whose routing key is not exactly their receiver.
ROUTING_MISMATCHES = f"""SELECT seq, key, receiver,
  CASE WHEN key IS NULL THEN 'null_key' WHEN receiver IS NULL THEN 'null_receiver'
       WHEN {_f('key')} = {_f('receiver')} THEN 'case_only' ELSE 'other' END AS kind
FROM chat_messages WHERE key IS DISTINCT FROM receiver OR key IS NULL"""

# User names with several exact spellings that fold together.
NAME_VARIANTS = f"""WITH s AS (
  SELECT sender AS n FROM chat_messages UNION SELECT key FROM chat_messages
  UNION SELECT key FROM block_updates UNION SELECT unnest(blocked_users) FROM block_updates
), d AS (SELECT DISTINCT n FROM s WHERE n IS NOT NULL)
SELECT {_f('n')} AS name_fold, list_sort(list(n)) AS spellings, count(*) AS n
FROM d GROUP BY 1 HAVING count(*) >= 2"""

# Null, blank, padded and self entries of the block lists.
BAD_BLOCK_ENTRIES = f"""WITH r AS (
  SELECT DISTINCT seq, key, blocked_users FROM block_updates WHERE key IS NOT NULL AND blocked_users IS NOT NULL
), e AS (
  SELECT seq, key, unnest(range(len(blocked_users))) AS pos, unnest(blocked_users) AS entry FROM r
), c AS (
  SELECT seq, key, CAST(pos AS INTEGER) AS pos, entry,
         CASE WHEN entry IS NULL THEN 'null'
              WHEN regexp_matches(entry, '^\\s*$') THEN 'blank'
              WHEN regexp_matches(entry, '^\\s|\\s$') THEN 'padded'
              WHEN {_f('entry')} = {_f('key')} THEN 'self' END AS reason
  FROM e
)
SELECT * FROM c WHERE reason IS NOT NULL"""

# Drafts, quota, kept and dropped per sender.
QUOTA_USAGE = """WITH c AS (
  SELECT sender, count(*) AS drafts FROM chat_messages WHERE sender IS NOT NULL GROUP BY sender
)
SELECT c.sender, c.drafts, l.max_messages AS quota,
       CAST(CASE WHEN l.max_messages IS NULL THEN 0 ELSE least(c.drafts, l.max_messages) END AS BIGINT) AS kept,
       CAST(c.drafts - CASE WHEN l.max_messages IS NULL THEN 0 ELSE least(c.drafts, l.max_messages) END AS BIGINT) AS dropped
FROM c LEFT JOIN sender_limits l USING (sender)"""

# Drafts within their sender's quota, as message records.
PUBLISHED_MESSAGES = """WITH r AS (
  SELECT m.*, l.max_messages, row_number() OVER (PARTITION BY m.sender ORDER BY m.seq) AS rn
  FROM chat_messages m JOIN sender_limits l ON l.sender = m.sender
  WHERE l.max_messages IS NOT NULL
)
SELECT seq, receiver AS key, sender, receiver, content, false AS blocked FROM r WHERE rn <= max_messages"""

# Distinct letter runs of the corpus with document counts.
VOCABULARY = """WITH w AS (
  SELECT DISTINCT doc_id, unnest(regexp_extract_all(text, '\\p{L}+')) AS word FROM corpus WHERE text IS NOT NULL
)
SELECT word, count(*) AS docs FROM w GROUP BY word"""

# Vocabulary words never banned, ignoring case.
ALLOWED_VOCABULARY = f"""WITH v AS ({VOCABULARY})
SELECT word, docs FROM v
WHERE {_f('word')} NOT IN (SELECT {_f('word')} FROM word_updates WHERE banned AND word IS NOT NULL)"""

# Texts cut at every full stop.
SENTENCES = """WITH s AS (
  SELECT doc_id, CASE WHEN text = '' THEN ['']
                      WHEN regexp_replace(text, '\\.+$', '') = '' THEN CAST([] AS VARCHAR[])
                      ELSE string_split(regexp_replace(text, '\\.+$', ''), '.') END AS p
  FROM corpus WHERE text IS NOT NULL
)
SELECT doc_id, CAST(unnest(range(len(p))) AS INTEGER) AS pos, unnest(p) AS sentence FROM s"""
