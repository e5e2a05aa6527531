"""Find banned words without moving a message.

Splitting messages into rows, joining them to the bans and putting them together
again costs a shuffle of whole message bodies. As long as every task can hold all
bans, it looks the words of its own messages up instead. The bans of all words lie
in one sorted array with the number of bans in force after each change, so a word
that was banned and lifted many times costs one search like any other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from mutegate.functions.casefold import finish_fold, half_fold

MOST_RULES = 1_000_000  # that each task holds, at some 60 bytes each


class RuleIndex:
    """The bans ``(word_fold, lo, hi)`` of a table, for many lookups at once."""

    def __init__(self, rules: pa.Table):
        rules = rules.filter(pc.greater(pc.binary_length(rules["word_fold"]), 0)).combine_chunks()
        self.words = pc.unique(rules["word_fold"])
        word = pc.index_in(rules["word_fold"], value_set=self.words).to_numpy().astype(np.int64)
        lo = rules["lo"].fill_null(np.iinfo(np.int64).min).to_numpy()
        ended = rules["hi"].is_valid().to_numpy()
        hi = rules["hi"].drop_null().to_numpy()
        self.bounds = np.unique(np.concatenate([lo, hi]))
        self.size = 2 * len(self.bounds) + 1
        begins = word * self.size + 2 * np.searchsorted(self.bounds, lo) + 1
        ends = word[ended] * self.size + 2 * np.searchsorted(self.bounds, hi)
        changes = np.concatenate([begins, ends])
        order = np.argsort(changes, kind="stable")
        self.changes = changes[order]
        self.in_force = np.append(0, np.cumsum(np.where(order < len(begins), 1, -1)))

    def is_banned(self, word: np.ndarray, seq: np.ndarray) -> np.ndarray:
        """Whether ``lo < seq < hi`` holds for any ban of each word (a place in
        ``words``). At a bound itself, bans have ended and none has begun."""
        place = np.searchsorted(self.bounds, seq, "left") + np.searchsorted(self.bounds, seq, "right")
        first = np.searchsorted(self.changes, word * self.size)
        return self.in_force[np.searchsorted(self.changes, word * self.size + place)] > self.in_force[first]

    def positions(self, texts: pa.Array, seq: pa.Array) -> pa.Array:
        """Per message, half folded, the 0-based positions of its banned pieces."""
        pieces = pc.split_pattern(texts, " ")
        distinct = pieces.flatten().dictionary_encode()
        word = pc.index_in(finish_fold(distinct.dictionary), value_set=self.words).take(distinct.indices)
        at = np.flatnonzero(word.is_valid())
        starts = pieces.offsets.to_numpy()
        message = np.searchsorted(starts, at, "right") - 1
        banned = self.is_banned(word.take(pa.array(at)).to_numpy().astype(np.int64), seq.fill_null(0).to_numpy()[message])
        at, message = at[banned], message[banned]
        ends = np.searchsorted(message, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at - starts[message], pa.int32()))


def banned_positions(rules: DataFrame) -> Callable[[Column], Column] | None:
    """A function from message content to the positions that ``rules`` mask in it
    (none for null), for rows with a ``seq``. None if there are too many rules, or
    if their bounds are not plain numbers, as positions in a broker's log are not."""
    if rules.schema["lo"].dataType != LongType():
        return None
    found = rules.select("word_fold", "lo", "hi").limit(MOST_RULES + 1).toArrow()
    if found.num_rows > MOST_RULES:
        return None
    index = RuleIndex(found)

    @F.arrow_udf("array<int>")
    def positions(texts: pa.Array, seq: pa.Array) -> pa.Array:
        return index.positions(texts, seq)

    return lambda content: positions(half_fold(F.when(F.col("seq").isNotNull(), content)), F.col("seq"))
