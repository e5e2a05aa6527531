"""Block lists: fold the change log into rule tables and decide blocking.

A receiver's block list only grows. Each update record carries the full or
partial list an owner sent; the fold appends it to what it knew and drops
exact duplicates. Blocking compares the sender with the list ignoring case,
so the list is compacted into *edges* ``(key, fold(blocked user), since)``:
one row per owner and folded name, with the first ``seq`` that listed it.
A message is blocked when an edge for its exact key and its folded sender
exists (``since < seq`` when rules count only from their arrival).

Every aggregation here is keyed by ``(key, element)`` before it is keyed by
``key`` alone, so a hot owner with millions of updates is pre-aggregated
map-side and only its distinct elements reach one task; the list history
runs its concatenation per (owner, seq bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.operators.ordering import bucket_of, bucket_spec

AS_OF = "as_of"
SNAPSHOT = "snapshot"
TIMINGS = (AS_OF, SNAPSHOT)

MOST_EDGES = 2_000_000  # that each executor holds, at some 100 bytes each


def check_timing(timing: str) -> str:
    if timing not in TIMINGS:
        raise ValueError(f"timing must be one of {TIMINGS}, got {timing!r}")
    return timing


def _first_occurrences(block_updates: DataFrame) -> DataFrame:
    """Per (key, exact element): where it first appeared, as ``first`` =
    struct(seq, pos). Null elements form one group of their own."""
    elems = block_updates.where(F.col("key").isNotNull()).select(
        "key", "seq", F.posexplode("blocked_users").alias("pos", "u")
    )
    return elems.groupBy("key", "u").agg(F.min(F.struct("seq", "pos")).alias("first"))


def merge_block_lists(block_updates: DataFrame) -> DataFrame:
    """Fold the block-list log into one list per owner key.

    ``user_name`` is the one of the key's earliest record (even if null);
    ``blocked_users`` concatenates the lists in ``seq`` order keeping the
    first occurrence of each exact value (a null element is kept once);
    ``last_seq`` is the key's latest record. Replayed records change nothing.
    """
    rows = block_updates.where(F.col("key").isNotNull())
    heads = rows.groupBy("key").agg(
        F.min_by("user_name", "seq").alias("user_name"),
        F.max("seq").alias("last_seq"),
    )
    lists = (
        _first_occurrences(block_updates)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("first", "u"))).alias("l"))
        .select("key", F.col("l.u").alias("blocked_users"))
    )
    return heads.join(lists, "key", "left").select(
        "key",
        "user_name",
        F.coalesce("blocked_users", F.array().cast("array<string>")).alias("blocked_users"),
        "last_seq",
    )


def block_list_history(block_updates: DataFrame) -> DataFrame:
    """The merged list of each owner as it stood after every update record.

    Each record contributes only the elements it lists first; the list after
    a record is the concatenation of those contributions in ``seq`` order.
    The running concatenation is two-level, so a hot owner is spread over
    many tasks: within (owner, seq bucket) a window concatenates the
    contributions so far, and the contributions of the owner's earlier
    buckets (one row per bucket) are carried in front.
    """
    empty = F.array().cast("array<string>")
    rows = (
        block_updates.where(F.col("key").isNotNull())
        .groupBy("key", "seq")
        .agg(F.first("user_name", ignorenulls=False).alias("user_name"))
    )
    spec = bucket_spec(rows, "seq")
    if spec is None:
        return block_updates.sparkSession.createDataFrame(
            [], "seq BIGINT, key STRING, user_name STRING, blocked_users ARRAY<STRING>"
        )
    fresh = (
        _first_occurrences(block_updates)
        .select("key", F.col("first.seq").alias("seq"), F.col("first.pos").alias("pos"), "u")
        .groupBy("key", "seq")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "u"))).alias("l"))
        .select("key", "seq", F.col("l.u").alias("fresh"))
    )
    x = (
        rows.join(fresh, ["key", "seq"], "left")
        .withColumn("fresh", F.coalesce("fresh", empty))
        .withColumn("_bucket", bucket_of("seq", spec))
    )
    inside = Window.partitionBy("key", "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_inside", F.flatten(F.collect_list("fresh").over(inside))).withColumn(
        "_first_name", F.first("user_name", ignorenulls=False).over(inside)
    )
    totals = x.groupBy("key", "_bucket").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("seq", "fresh"))).getField("fresh")).alias("_total"),
        F.min_by("user_name", "seq").alias("_bucket_name"),
    )
    before = Window.partitionBy("key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "key",
        "_bucket",
        F.flatten(F.collect_list("_total").over(before)).alias("_carry"),
        F.first("_bucket_name", ignorenulls=False).over(before).alias("_carry_name"),
        F.count(F.lit(1)).over(before).alias("_earlier"),
    )
    x = x.join(carried, ["key", "_bucket"])
    return x.select(
        "seq",
        "key",
        F.when(F.col("_earlier") > 0, F.col("_carry_name")).otherwise(F.col("_first_name")).alias("user_name"),
        F.concat(F.coalesce("_carry", empty), "_inside").alias("blocked_users"),
    )


def block_edges(block_updates: DataFrame) -> DataFrame:
    """Case-folded edges ``(key, blocked, since)``: owner ``key`` blocks every
    sender whose fold equals ``blocked`` from ``since`` on. Null keys, null
    lists and null elements yield no edge; nothing is trimmed."""
    return (
        block_updates.where(F.col("key").isNotNull())
        .select("key", "seq", F.explode("blocked_users").alias("u"))
        .where(F.col("u").isNotNull())
        .groupBy("key", fold("u").alias("blocked"))
        .agg(F.min("seq").alias("since"))
    )


def _held_by_all(edges: DataFrame) -> DataFrame:
    """``edges``, to be broadcast unless there are too many. The size of the log,
    by which Spark would decide, says little about them: most updates repeat what
    the list already holds."""
    return F.broadcast(edges) if edges.count() <= MOST_EDGES else edges


def with_blocked(messages: DataFrame, edges: DataFrame, timing: str = AS_OF, name: str = "blocked") -> DataFrame:
    """Add boolean column ``name``: the message's key blocks its sender.

    Messages are joined straight to the edges, reduced to one row per pair so
    that no message multiplies. Up to ``MOST_EDGES`` of them the message bodies
    stay where they are, however many messages are blocked."""
    check_timing(timing)
    first = edges.groupBy(F.col("key").alias("_key"), F.col("blocked").alias("_user")).agg(F.min("since").alias("_since"))
    out = messages.withColumn("_folded", fold("sender"))
    out = out.join(_held_by_all(first), (F.col("key") == F.col("_key")) & (F.col("_folded") == F.col("_user")), "left")
    hit = F.col("_since") < F.col("seq") if timing == AS_OF else F.col("_key").isNotNull()
    return out.withColumn(name, F.coalesce(hit, F.lit(False))).drop("_key", "_user", "_since", "_folded")


def flag_blocked(messages: DataFrame, edges: DataFrame, timing: str = AS_OF) -> DataFrame:
    """Overwrite ``blocked`` on every message (incoming values are ignored)."""
    return with_blocked(messages, edges, timing).select(*messages.columns)
