"""The two moderation stages, runnable on their own.

The block stage flags each message against the block lists and routes it to
the blocked or the unblocked table, content untouched. The mask stage reads
the unblocked table and masks it into the processed table. Run one after the
other they give the delivered rows of the fused plan; the fused plan is
cheaper because it never writes the unblocked table in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutegate.functions.text import DEFAULT_MASK
from mutegate.operators.blocking import AS_OF, block_edges, flag_blocked
from mutegate.operators.masking import mask_messages
from mutegate.operators.words import mask_rules
from mutegate.plans.moderate import (
    REASON_NULL_CONTENT,
    REASON_NULL_SENDER,
    ROUTE_BLOCKED,
    ROUTE_DELIVERED,
    ROUTE_INVALID,
    check_mask,
)

ROUTE_UNBLOCKED = "unblocked"


def block_stage(
    messages: DataFrame,
    block_updates: DataFrame | None = None,
    timing: str = AS_OF,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Every message with ``blocked`` overwritten and a ``route``: ``blocked``,
    ``unblocked``, or ``invalid`` (null sender, reason ``null_sender``).
    Null content is fine here; the mask stage rejects it. ``edges`` may be
    given pre-built instead of the log."""
    if edges is None:
        edges = block_edges(block_updates)
    flagged = flag_blocked(messages, edges, timing)
    reason = F.when(F.col("sender").isNull(), F.lit(REASON_NULL_SENDER))
    route = (
        F.when(F.col("sender").isNull(), F.lit(ROUTE_INVALID))
        .when(F.col("blocked"), F.lit(ROUTE_BLOCKED))
        .otherwise(F.lit(ROUTE_UNBLOCKED))
    )
    return flagged.select(*messages.columns, route.alias("route"), reason.alias("reason"))


def mask_stage(
    unblocked: DataFrame,
    word_updates: DataFrame | None = None,
    timing: str = AS_OF,
    lift: bool = False,
    mask: str = DEFAULT_MASK,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Mask the block stage's unblocked rows. Null content is invalid (reason
    ``null_content``); every other row is ``delivered`` with masked content.
    ``rules`` may be given pre-built instead of the log."""
    check_mask(mask)
    if rules is None:
        rules = mask_rules(word_updates, timing, lift)
    invalid = F.col("content").isNull()
    return mask_messages(unblocked, rules, mask).select(
        *unblocked.columns,
        F.when(invalid, F.lit(ROUTE_INVALID)).otherwise(F.lit(ROUTE_DELIVERED)).alias("route"),
        F.when(invalid, F.lit(REASON_NULL_CONTENT)).alias("reason"),
    )
