"""Token-level masking of message content against banned-word rules.

Messages are cut into space-delimited pieces with ``posexplode`` and the
pieces are left-semi joined to the rules on the folded piece (plus the
``lo < seq < hi`` window). Catalyst and AQE pick the physical join: a small
rule table is broadcast (no shuffle of pieces at all); a dictionary-sized one
is shuffle-joined on the folded piece, with AQE splitting hot words. Only the
hits are aggregated back to one row per message, so the rewrite of
``content`` needs nothing but the message row and its list of hit positions.

Words that were banned and lifted many times are not tried against each of
those bans: their changes and occurrences are put into one order, in which the
number of bans in force is carried forward.

While there are few messages, the list of their hits can be broadcast, and no
message body moves. Beyond that a filter of a fixed size, a bitmap of the hashes
of all banned words, first tells row by row which messages may hold one. Only
their bodies are shuffled; those of the others, most of the table, never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.functions.text import DEFAULT_MASK, mask_pieces, space_pieces
from mutegate.operators.ordering import bucket_spec, with_running

MANY_BANS = 200  # of one word, from which on a second pass costs less than comparing its occurrences with each
MANY_MESSAGES = 2_000_000  # from which on their hits may be too many to broadcast
FILTER_BITS = 20  # of a hash, which gives a bitmap of 128 KB


def _two_hashes(h: Column) -> tuple[Column, Column]:
    """Two places in the bitmap from one 64-bit hash."""
    size = F.lit((1 << FILTER_BITS) - 1)
    return h.bitwiseAND(size), F.shiftrightunsigned(h, 32).bitwiseAND(size)


def has_many_messages(messages: DataFrame) -> bool:
    """Whether the hits of the messages may be too many for a broadcast."""
    return messages.select("seq").count() > MANY_MESSAGES


def may_hold_rule_word(content: str, rules: DataFrame) -> Column:
    """False for messages without any word of ``rules``; true for all others and
    for a few more by chance, or for many if the dictionary is very large. Null
    content holds none. The driver reads the bitmap, whatever the dictionary."""
    h = F.xxhash64("word_fold")
    places = rules.select(F.explode(F.array(*_two_hashes(h))).alias("place"))
    group = F.shiftright("place", 6)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = [0] * (1 << FILTER_BITS - 6)
    for row in places.groupBy(group.alias("n")).agg(F.bit_or(bit).alias("bits")).collect():
        words[row.n] = row.bits
    bitmap = F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")

    def is_set(place: Column) -> Column:
        own = F.call_function("shiftright", F.get(bitmap, F.shiftright(place, 6)), place.bitwiseAND(F.lit(63)).cast("int"))
        return own.bitwiseAND(F.lit(1)) == 1

    def in_bitmap(h: Column) -> Column:
        first, second = _two_hashes(h)
        return is_set(first) & is_set(second)

    hashes = F.transform(F.split(content, " "), lambda piece: F.xxhash64(fold(piece)))
    return F.coalesce(F.exists(hashes, in_bitmap), F.lit(False))


def pieces(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per space-delimited piece: ``seq, <carry...>, pos, token``."""
    return messages.where(F.col("content").isNotNull()).select(
        "seq", *carry, F.posexplode(space_pieces("content")).alias("pos", "token")
    )


def folded_pieces(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``seq, <carry...>, pos, token, word``: the non-empty pieces of each
    message with their fold.

    Pieces are folded one by one: most are pure ASCII and take Spark's fast
    lower-casing path, which folding a whole mixed-script message would lose.
    """
    return (
        pieces(messages, carry)
        .where(F.col("token") != "")
        .select("seq", *carry, "pos", "token", fold("token").alias("word"))
    )


def matched_pieces(messages: DataFrame, rules: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pieces that the rules mask: ``seq, <carry...>, pos, token, word``
    (``word`` is the fold of the token). The left-semi join keeps the
    piece's own columns, so the token as written and any carried message
    columns need no join back."""
    p = folded_pieces(messages, carry)
    ended = rules.where(F.col("hi").isNotNull())  # none unless lifts are honoured
    often = ended.groupBy("word_fold").count().where(F.col("count") >= MANY_BANS).select("word_fold")
    if often.isEmpty():
        return _compared_pieces(p, rules)
    of_often = p.join(often, F.col("word") == F.col("word_fold"), "left_semi")
    in_order = _ordered_pieces(of_often, rules.join(often, "word_fold", "left_semi"), bucket_spec(messages, "seq"))
    return _compared_pieces(p, rules.join(often, "word_fold", "left_anti")).unionByName(in_order)


def _compared_pieces(p: DataFrame, rules: DataFrame) -> DataFrame:
    """Pieces that a rule masks, each compared with all rules of its word."""
    r = rules.select("word_fold", F.col("lo").alias("r_lo"), F.col("hi").alias("r_hi"))
    cond = (
        (F.col("word") == F.col("word_fold"))
        & (F.col("r_lo").isNull() | (F.col("r_lo") < F.col("seq")))
        & (F.col("r_hi").isNull() | (F.col("seq") < F.col("r_hi")))
    )
    return p.join(r, cond, "left_semi")


def _ordered_pieces(p: DataFrame, rules: DataFrame, spec: tuple[int, int, int] | None) -> DataFrame:
    """As :func:`_compared_pieces`, from the number of bans in force at each
    piece. At equal ``seq`` a ban has already ended and none has begun yet."""
    if spec is None:
        return p.where("false")
    begins = F.struct(F.coalesce("lo", F.lit(spec[0] - 1)).alias("seq"), F.lit(2).alias("_turn"), F.lit(1).alias("_bans"))
    ends = F.struct(F.col("hi").alias("seq"), F.lit(0).alias("_turn"), F.lit(-1).alias("_bans"))
    changes = rules.select(F.col("word_fold").alias("word"), F.explode(F.array(begins, ends)).alias("change"))
    changes = changes.select("word", "change.*").where(F.col("seq").isNotNull())
    merged = p.withColumns({"_turn": F.lit(1), "_bans": F.lit(0)}).unionByName(changes, allowMissingColumns=True)
    counted = with_running(merged, ["word"], ["seq", "_turn"], "_bans", "sum", "_in_force", True, spec)
    return counted.where((F.col("_turn") == 1) & (F.col("_in_force") > 0)).select(*p.columns)


def hit_positions(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """``seq, hit_pos`` (array of masked positions) for messages with a hit."""
    return matched_pieces(messages, rules).groupBy("seq").agg(F.collect_list("pos").alias("hit_pos"))


def mask_messages(messages: DataFrame, rules: DataFrame, mask: str = DEFAULT_MASK) -> DataFrame:
    """Rewrite ``content``: matched pieces become ``mask``, pieces are rejoined
    with single spaces (trailing spaces vanish, inner runs stay). Rows with
    null content pass unchanged; all other columns pass through."""
    many = has_many_messages(messages)
    possible = may_hold_rule_word("content", rules) if many else F.lit(True)
    found = messages.where(possible)
    found = found.join(hit_positions(found, rules), "seq", "left").withColumn(
        "content", mask_pieces(space_pieces("content"), "hit_pos", mask)
    )
    found = found.select(*messages.columns)
    return messages.where(~possible).withColumn("content", F.rtrim("content")).unionByName(found) if many else found
