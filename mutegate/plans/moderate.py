"""The moderation pipeline: block, then mask, then route.

``moderate_routed`` is the single plan behind every moderation job, built
from three steps (``with_blocked``, ``with_route``, ``with_masks``). Messages
are joined straight to the block edges, which are broadcast unless there are
millions. Banned words are looked up where the messages are. If there are too many
for that, their hit positions come from a narrow scan of ``seq, content`` and are
joined back by ``seq``; where that list may be too large for a broadcast, only
messages that may hold a banned word take part. Each message then gets:

- ``blocked``: its sender is on its receiver key's list (ignoring case);
- ``route``: ``blocked``, ``delivered`` or ``invalid``;
- ``reason``: ``null_sender`` or ``null_content`` for invalid rows, else null;
- ``content``: masked for delivered rows, untouched otherwise;
- ``content_before`` and ``masks``, the number of pieces this run replaced.

``timing="as_of"`` counts a rule for a message only when the rule arrived
first (``rule.seq < message.seq``); ``"snapshot"`` applies the final rules to
every message, as when all rules are loaded before any message is sent.
``lift=False`` keeps an add-only word set (a lift never unbans); ``True``
honours lifted bans (the latest flag of each exact word decides).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutegate.functions.text import DEFAULT_MASK, mask_pieces, space_pieces
from mutegate.operators.blocking import AS_OF, block_edges, check_timing, with_blocked
from mutegate.operators.masking import has_many_messages, hit_positions, may_hold_rule_word
from mutegate.operators.rule_index import banned_positions
from mutegate.operators.words import mask_rules

ROUTE_BLOCKED = "blocked"
ROUTE_DELIVERED = "delivered"
ROUTE_INVALID = "invalid"

REASON_NULL_SENDER = "null_sender"
REASON_NULL_CONTENT = "null_content"


def check_mask(mask: str) -> str:
    """Reject a mask that is empty or holds a space (it would change the pieces)."""
    if not mask or " " in mask:
        raise ValueError("mask must be a non-empty string without spaces")
    return mask


def with_route(x: DataFrame, blocked: str, route: str, reason: str) -> DataFrame:
    """Add ``reason`` (why a message is invalid, else null) and ``route``."""
    why = (
        F.when(F.col("sender").isNull(), F.lit(REASON_NULL_SENDER))
        .when(~F.col(blocked) & F.col("content").isNull(), F.lit(REASON_NULL_CONTENT))
    )
    where = (
        F.when(why.isNotNull(), F.lit(ROUTE_INVALID))
        .when(F.col(blocked), F.lit(ROUTE_BLOCKED))
        .otherwise(F.lit(ROUTE_DELIVERED))
    )
    return x.withColumn(reason, why).withColumn(route, where)


def join_masks(
    x: DataFrame,
    messages: DataFrame,
    rules: DataFrame,
    mask: str,
    route: str,
    content: str,
    masks: str,
) -> DataFrame:
    """Add ``content`` (the input content, masked on delivered rows) and
    ``masks`` (pieces replaced). The pieces of a narrow scan of ``messages``
    are joined to the rules, and the hit positions joined back."""
    delivered = F.col(route) == ROUTE_DELIVERED
    hits = f"_{content}_hits"
    found = hit_positions(messages.where(F.col("sender").isNotNull()), rules).withColumnRenamed("hit_pos", hits)
    masked = mask_pieces(space_pieces("content"), hits, mask)
    count = F.size(F.coalesce(hits, F.array().cast("array<int>")))
    return (
        x.join(found, "seq", "left")
        .withColumn(content, F.when(delivered, masked).otherwise(F.col("content")))
        .withColumn(masks, F.when(delivered, count).otherwise(F.lit(0)).cast("int"))
        .drop(hits)
    )


def with_masks(
    x: DataFrame,
    messages: DataFrame,
    rules: DataFrame,
    mask: str,
    route: str,
    content: str,
    masks: str,
) -> DataFrame:
    """As :func:`join_masks`, but no message moves while each task can hold all
    rules. With more rules and many messages, only delivered ones that may hold a
    banned word take part in the join. Without a hit, nothing but trailing spaces
    goes."""
    delivered = F.col(route) == ROUTE_DELIVERED
    positions = banned_positions(rules)
    if positions is not None:
        hits = f"_{content}_hits"
        x = x.withColumn(hits, positions(F.when(delivered, F.col("content"))))
        masked = F.when(F.size(hits) > 0, mask_pieces(space_pieces("content"), hits, mask)).otherwise(F.rtrim("content"))
        x = x.withColumn(content, F.when(delivered, masked).otherwise(F.col("content")))
        return x.withColumn(masks, F.coalesce(F.size(hits), F.lit(0))).drop(hits)
    if not has_many_messages(messages):
        return join_masks(x, messages, rules, mask, route, content, masks)
    possible = may_hold_rule_word("content", rules)
    found = join_masks(x.where(delivered & possible), messages.where(possible), rules, mask, route, content, masks)
    rest = x.where(~(delivered & possible))
    rest = rest.withColumn(content, F.when(delivered, F.rtrim("content")).otherwise(F.col("content")))
    return rest.withColumn(masks, F.lit(0)).unionByName(found)


def moderate_routed(
    messages: DataFrame,
    block_updates: DataFrame | None = None,
    word_updates: DataFrame | None = None,
    timing: str = AS_OF,
    lift: bool = False,
    mask: str = DEFAULT_MASK,
    edges: DataFrame | None = None,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Every input message with its verdict (see the module docstring).

    ``edges`` and ``rules`` may be given pre-built (for example from stored
    rule state in a stream); otherwise they are derived from the logs.
    """
    check_timing(timing)
    check_mask(mask)
    if edges is None:
        edges = block_edges(block_updates)
    if rules is None:
        rules = mask_rules(word_updates, timing, lift)
    cols = messages.columns
    x = with_blocked(messages, edges, timing, "_blocked")
    x = with_route(x, "_blocked", "route", "reason")
    x = with_masks(x, messages, rules, mask, "route", "_content", "masks")
    out = {"content": F.col("_content").alias("content"), "blocked": F.col("_blocked").alias("blocked")}
    return x.select(
        *[out.get(c, F.col(c)) for c in cols],
        "route",
        "reason",
        F.col("content").alias("content_before"),
        "masks",
    )


def compare_modes(
    messages: DataFrame,
    block_updates: DataFrame,
    word_updates: DataFrame,
    first: tuple[str, bool],
    second: tuple[str, bool],
    mask: str = DEFAULT_MASK,
) -> DataFrame:
    """``seq`` with the verdict of two (timing, lift) modes side by side,
    ``first_*`` and ``second_*`` (blocked, route, content), from one scan of
    the messages: no join between two moderation plans."""
    edges = block_edges(block_updates)
    x = messages
    for prefix, (timing, lift) in (("first", first), ("second", second)):
        check_timing(timing)
        x = with_blocked(x, edges, timing, f"{prefix}_blocked")
        x = with_route(x, f"{prefix}_blocked", f"{prefix}_route", f"{prefix}_reason")
        rules = mask_rules(word_updates, timing, lift)
        x = with_masks(x, messages, rules, mask, f"{prefix}_route", f"{prefix}_content", f"{prefix}_masks")
    return x.select(
        "seq",
        *[f"{p}_{c}" for p in ("first", "second") for c in ("blocked", "route", "content")],
    )


def valid_rows(routed: DataFrame, columns: list[str]) -> DataFrame:
    """Blocked and delivered rows of a routed frame, with ``columns``."""
    return routed.where(F.col("route") != ROUTE_INVALID).select(*columns)


def moderate(
    messages: DataFrame,
    block_updates: DataFrame,
    word_updates: DataFrame,
    timing: str = AS_OF,
    lift: bool = False,
    mask: str = DEFAULT_MASK,
) -> DataFrame:
    """Every valid message with ``blocked`` decided and delivered content
    masked; invalid messages (null sender, or null content on an unblocked
    message) are left out. Columns are those of ``messages``."""
    routed = moderate_routed(messages, block_updates, word_updates, timing, lift, mask)
    return valid_rows(routed, messages.columns)


def invalid_messages(routed: DataFrame) -> DataFrame:
    """``seq, reason`` of every invalid message."""
    return routed.where(F.col("route") == ROUTE_INVALID).select("seq", "reason")
