"""Banned words: fold the word-rule log into flag tables and masking rules.

The log carries one flag per record: ``true`` bans the exact word, ``false``
lifts it, ``null`` is a deletion marker and is ignored. By default the set is
add-only (a lift never unbans); ``lift=True`` lets the latest flag of each
exact word decide. Word state is
keyed by the exact word, so lifting ``spam`` leaves ``Spam`` banned; only the
match against message pieces ignores case.

Masking consumes *rules* ``(word_fold, lo, hi)``: a piece whose fold equals
``word_fold`` is masked in a message with ``lo < seq < hi``, a null bound
being open. All four timing/lift modes reduce to this one shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.operators.blocking import AS_OF, check_timing
from mutegate.operators.ordering import with_next


def _flagged(word_updates: DataFrame) -> DataFrame:
    return word_updates.where(F.col("word").isNotNull() & F.col("banned").isNotNull())


def latest_word_flags(word_updates: DataFrame) -> DataFrame:
    """Current flag of each exact word: the flag of its latest non-null record."""
    return (
        _flagged(word_updates)
        .groupBy("word")
        .agg(F.max_by("banned", "seq").alias("banned"), F.max("seq").alias("seq"))
    )


def banned_words(word_updates: DataFrame) -> DataFrame:
    """Exact words whose latest flag bans them, with that record's seq."""
    return latest_word_flags(word_updates).where("banned").select("word", F.col("seq").alias("since"))


def ever_banned_words(word_updates: DataFrame) -> DataFrame:
    """The add-only set: every exact word banned at least once, since its
    first ban. Lifts never remove a word."""
    return (
        word_updates.where(F.col("word").isNotNull() & F.col("banned"))
        .groupBy("word")
        .agg(F.min("seq").alias("since"))
    )


def word_flag_history(word_updates: DataFrame, spec: tuple[int, int, int] | None = None) -> DataFrame:
    """Every flag change with ``next_seq``, the next change of the same exact
    word: the flag is in force for messages with ``seq < m < next_seq``.

    The next change is found per (word, seq bucket), so a word holding much
    of the log is spread over many tasks; replayed copies share their next
    seq and are dropped afterwards.
    """
    flagged = _flagged(word_updates).select("seq", "word", "banned")
    return with_next(flagged, ["word"], "seq", "next_seq", spec).dropDuplicates(["word", "seq"])


def _matchable(df: DataFrame) -> DataFrame:
    """Words that can equal a piece: non-empty and without U+0020."""
    return df.where((F.col("word") != "") & ~F.col("word").contains(" "))


def mask_rules(word_updates: DataFrame, timing: str = AS_OF, lift: bool = False) -> DataFrame:
    """Masking rules ``(word_fold, lo, hi)`` for the given timing and lift mode."""
    check_timing(timing)
    if timing == AS_OF and not lift:
        return (
            _matchable(ever_banned_words(word_updates))
            .groupBy(fold("word").alias("word_fold"))
            .agg(F.min("since").alias("lo"))
            .withColumn("hi", F.lit(None).cast("long"))
        )
    if timing == AS_OF and lift:
        return (
            _matchable(word_flag_history(word_updates))
            .where("banned")
            .select(fold("word").alias("word_fold"), F.col("seq").alias("lo"), F.col("next_seq").alias("hi"))
        )
    source = banned_words(word_updates) if lift else ever_banned_words(word_updates)
    return (
        _matchable(source)
        .select(fold("word").alias("word_fold"))
        .distinct()
        .select("word_fold", F.lit(None).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi"))
    )
