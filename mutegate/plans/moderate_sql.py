"""Reference SQL (DuckDB dialect) for the moderation plans.

Each constant states, as plainly as SQL allows, what a moderation plan
returns over the tables ``chat_messages``, ``block_updates`` and
``word_updates`` registered as views. Tests run them in DuckDB and compare
with the Spark plans row for row. They are written for clarity, not speed.
"""

from __future__ import annotations

from mutegate.functions.casefold import fold_sql as _f

_EDGES = f"""edges AS (
  SELECT key, {_f('u')} AS blocked, min(seq) AS since
  FROM (SELECT key, seq, unnest(blocked_users) AS u FROM block_updates WHERE key IS NOT NULL) x
  WHERE u IS NOT NULL
  GROUP BY 1, 2
)"""

_RULES_AS_OF = f"""rules AS (
  SELECT {_f('word')} AS w, min(seq) AS lo, CAST(NULL AS BIGINT) AS hi
  FROM word_updates WHERE banned AND word IS NOT NULL AND word <> ''
  GROUP BY 1
)"""

_RULES_AS_OF_LIFT = f"""flags AS (
  SELECT * FROM word_updates WHERE word IS NOT NULL AND banned IS NOT NULL
), rules AS (
  SELECT {_f('f.word')} AS w, f.seq AS lo,
         (SELECT min(g.seq) FROM flags g WHERE g.word = f.word AND g.seq > f.seq) AS hi
  FROM flags f WHERE f.banned AND f.word <> ''
)"""

_RULES_SNAPSHOT = f"""rules AS (
  SELECT DISTINCT {_f('word')} AS w, CAST(NULL AS BIGINT) AS lo, CAST(NULL AS BIGINT) AS hi
  FROM word_updates WHERE banned AND word IS NOT NULL AND word <> ''
)"""

_RULES_SNAPSHOT_LIFT = f"""latest AS (
  SELECT word, arg_max(banned, seq) AS banned
  FROM word_updates WHERE word IS NOT NULL AND banned IS NOT NULL
  GROUP BY word
), rules AS (
  SELECT DISTINCT {_f('word')} AS w, CAST(NULL AS BIGINT) AS lo, CAST(NULL AS BIGINT) AS hi
  FROM latest WHERE banned AND word <> ''
)"""


def _ctes(rules: str, as_of: bool, mask: str = "***") -> str:
    """CTEs ending in ``moderated``: every valid message with its verdict,
    delivered content and ``masks`` (pieces replaced), and ``marked``: every
    piece of a delivered message with ``hit``."""
    since = "AND e.since < m.seq" if as_of else ""
    return f"""WITH {_EDGES}, {rules},
flagged AS (
  SELECT m.*, EXISTS (
    SELECT 1 FROM edges e
    WHERE e.key = m.key AND e.blocked = {_f('m.sender')} {since}
  ) AS is_blocked
  FROM chat_messages m
), valid AS (
  SELECT * FROM flagged WHERE sender IS NOT NULL AND (is_blocked OR content IS NOT NULL)
), split AS (
  SELECT seq,
         CASE WHEN content = '' THEN ['']
              WHEN rtrim(content, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(content, ' '), ' ') END AS p
  FROM valid WHERE NOT is_blocked
), pieces AS (
  SELECT seq, unnest(p) AS token, unnest(range(len(p))) AS pos FROM split
), marked AS (
  SELECT seq, pos, token,
         token <> '' AND EXISTS (
           SELECT 1 FROM rules r
           WHERE r.w = {_f('token')}
             AND (r.lo IS NULL OR r.lo < pieces.seq)
             AND (r.hi IS NULL OR pieces.seq < r.hi)
         ) AS hit
  FROM pieces
), rejoined AS (
  SELECT seq, string_agg(CASE WHEN hit THEN '{mask}' ELSE token END, ' ' ORDER BY pos) AS c,
         count(*) FILTER (WHERE hit) AS masks
  FROM marked GROUP BY seq
), moderated AS (
  SELECT v.seq, v.key, v.sender, v.receiver,
         CASE WHEN v.is_blocked THEN v.content ELSE coalesce(j.c, '') END AS content,
         v.is_blocked AS blocked, v.sent_at, v.content AS content_before,
         CASE WHEN v.is_blocked THEN 0 ELSE coalesce(j.masks, 0) END AS masks
  FROM valid v LEFT JOIN rejoined j USING (seq)
)"""


_MESSAGE_COLUMNS = "seq, key, sender, receiver, content, blocked, sent_at"


def _moderated(rules: str, as_of: bool, mask: str = "***") -> str:
    return f"{_ctes(rules, as_of, mask)}\nSELECT {_MESSAGE_COLUMNS} FROM moderated"


_AS_OF = _ctes(_RULES_AS_OF, as_of=True)

# Messages moderated with rules counted from their arrival, lifts ignored.
MODERATED_AS_OF = _moderated(_RULES_AS_OF, as_of=True)
# The same with a caller-chosen mask, here "[X]".
MODERATED_AS_OF_CUSTOM_MASK = _moderated(_RULES_AS_OF, as_of=True, mask="[X]")
# Messages moderated with rules counted from their arrival, lifts honoured.
MODERATED_AS_OF_LIFT = _moderated(_RULES_AS_OF_LIFT, as_of=True)
# Messages moderated against the final rules, lifts ignored.
MODERATED_SNAPSHOT = _moderated(_RULES_SNAPSHOT, as_of=False)
# Messages moderated against the final rules, lifts honoured.
MODERATED_SNAPSHOT_LIFT = _moderated(_RULES_SNAPSHOT_LIFT, as_of=False)

# Delivered messages as the receiver reads them.
INBOX = f"{_AS_OF}\nSELECT seq, receiver, sender, content FROM moderated WHERE NOT blocked"

# Per valid message: outcome, content before and after, pieces replaced.
AUDIT = f"""{_AS_OF}
SELECT seq, key, sender,
       CASE WHEN blocked THEN 'blocked' WHEN masks > 0 THEN 'masked' ELSE 'clean' END AS outcome,
       content_before, content AS content_after, CAST(masks AS INTEGER) AS masks
FROM moderated"""

# Messages left out as invalid, with the reason.
INVALID_MESSAGES = f"""{_AS_OF}
SELECT seq, CASE WHEN sender IS NULL THEN 'null_sender' ELSE 'null_content' END AS reason
FROM flagged WHERE sender IS NULL OR (NOT is_blocked AND content IS NULL)"""

# Completion counters of a run.
RECONCILED_COUNTS = f"""{_AS_OF}
SELECT n AS expected, b AS blocked, p AS processed, n - b - p AS remaining, n - b - p = 0 AS done
FROM (SELECT (SELECT count(*) FROM chat_messages) AS n,
             (SELECT count(*) FROM moderated WHERE blocked AND key IS NOT NULL) AS b,
             (SELECT count(*) FROM moderated WHERE NOT blocked AND key IS NOT NULL) AS p)"""

# Per exact receiver key: arrivals, blocked, delivered, masked, masks.
RECEIVER_SUMMARY = f"""{_AS_OF}
SELECT key, count(*) AS messages, count(*) FILTER (WHERE blocked) AS blocked,
       count(*) FILTER (WHERE NOT blocked) AS delivered,
       count(*) FILTER (WHERE NOT blocked AND masks > 0) AS masked,
       CAST(coalesce(sum(masks), 0) AS BIGINT) AS masks
FROM moderated GROUP BY key"""

# The 100 senders with most blocked messages.
TOP_BLOCKED_SENDERS = f"""{_AS_OF}
SELECT CAST(row_number() OVER (ORDER BY blocked DESC, sender) AS INTEGER) AS rank, sender, blocked, receivers
FROM (SELECT sender, count(*) AS blocked, count(DISTINCT key) AS receivers
      FROM moderated WHERE blocked GROUP BY sender)
ORDER BY blocked DESC, sender LIMIT 100"""

# Every piece moderation replaced, with its fold.
MASKED_PIECES = f"""{_AS_OF}
SELECT seq, CAST(pos AS INTEGER) AS pos, token, {_f('token')} AS word FROM marked WHERE hit"""

# Per masked word: masks, messages, senders.
MASKED_WORD_COUNTS = f"""{_AS_OF}
SELECT {_f('k.token')} AS word, count(*) AS masks, count(DISTINCT k.seq) AS messages,
       count(DISTINCT m.sender) AS senders
FROM marked k JOIN moderated m USING (seq) WHERE k.hit GROUP BY 1"""

# Masks the receiver sees per delivered message, typed ones included.
MASKS_SEEN = f"""{_AS_OF}
SELECT seq, key, sender, receiver,
       CAST(len(list_filter(CASE WHEN content = '' THEN [''] WHEN rtrim(content, ' ') = '' THEN CAST([] AS VARCHAR[])
                 ELSE string_split(rtrim(content, ' '), ' ') END, lambda t: t = '***')) AS INTEGER) AS masks
FROM moderated WHERE NOT blocked"""

# Delivered messages, masked (the processed table).
DELIVERED = f"{_AS_OF}\nSELECT {_MESSAGE_COLUMNS} FROM moderated WHERE NOT blocked"
