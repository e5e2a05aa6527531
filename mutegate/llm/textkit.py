"""Small helpers shared by the text operators.

Columns: null text counts as empty, only the letters A-Z are folded, and a
word is a run of bytes other than space and tab to carriage return.

Arrays: Python tasks see texts as one byte buffer per chunk of rows, so numpy
works on whole chunks. A chunk holds about a megabyte (or one longer text),
which bounds a task's memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_of(col: str) -> Column:
    """The text, empty when null."""
    return F.coalesce(F.col(col), F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII takes the fast path."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def keep_one_row_each(docs: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``kept``, one row for each
    (key, text). Null keys match null keys. Columns and their order stay."""
    # One key column for the join and the window, so texts are moved once. The
    # rows travel as structs, so that their column names can't clash.
    named = F.coalesce(F.col(key).cast("string"), F.lit("null")).alias("key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), named, F.sha2(text_of("text"), 256).alias("sha"))
    rows = rows.join(kept.select(named).distinct(), "key", "left_semi")
    first = Window.partitionBy("key", "sha").orderBy("sha")
    return rows.withColumn("nth", F.row_number().over(first)).where("nth = 1").select("row.*")


def byte_chunks(col: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for consecutive chunks of a string
    column; text ``i`` of a chunk is ``bytes[offsets[i]:offsets[i + 1]]``."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    col = pc.fill_null(col, "").cast(pa.large_string())
    n = len(col)
    if n == 0:
        return
    _, offsets, data = col.buffers()
    offsets = np.frombuffer(offsets, np.int64)[col.offset : col.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@cache
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)


@cache
def _powers(length: int, inverse: bool) -> np.ndarray:
    factors = np.full(length, _BASE_INVERSE if inverse else _BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(length: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to ``length - 1`` of the hash base, modulo 2**64."""
    size = 1 << max(20, int(length - 1).bit_length())
    return _powers(size, inverse)[:length]


def rolling_sums(data: np.ndarray, seed: int = 1) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` reads the polynomial hash of
    any span in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(seed)[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans: equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def fold_bytes(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased; other bytes, those of longer letters included, stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words: all but space and tab to carriage return."""
    return (data != 32) & ((data < 9) | (data > 13))


def term_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to terms: ASCII letters and digits, and all bytes of
    characters beyond ASCII."""
    return _TERM_BYTES[data]


_TERM_BYTES = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: the byte span of every run of bytes that are
    ``inside``, and for each text the index of its first run (one more entry
    than there are texts)."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    opens[cuts] = inside[cuts]
    inner = cuts[cuts > 0]
    closes[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The :func:`runs` of word bytes."""
    return runs(word_bytes(data), offsets)


class Words(NamedTuple):
    """The words of some whole texts, or of one slice of a long text."""

    row: int  # of the first text
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and one past the last
    seen: int  # words at the front that the slice before held too
    at: int  # place in the text of the slice's first word


def word_slices(col: pa.Array, inside: Callable[[np.ndarray], np.ndarray], lap: int = 0) -> Iterator[Words]:
    """The words of a string column, about a megabyte at a time. Texts longer
    than that come in slices cut between words. Each slice repeats the last
    ``lap`` words of the one before, so that no run of ``lap + 1`` words is cut."""
    for row, data, offsets in byte_chunks(col):
        begin, cut, seen, at = 0, 0, 0, 0
        while True:
            cut = len(data) if len(offsets) > 2 else _gap_after(data, cut + CHUNK_BYTES, inside)
            part = data[begin:cut]
            own = offsets if len(offsets) > 2 else np.array([0, len(part)])
            starts, ends, first = runs(inside(part), own)
            yield Words(row, part, starts, ends, first, seen, at)
            if cut == len(data):
                break
            seen = min(lap, len(starts))
            at += len(starts) - seen
            begin = begin + int(starts[-seen]) if seen else cut


def _gap_after(data: np.ndarray, at: int, inside: Callable[[np.ndarray], np.ndarray]) -> int:
    """The first place from ``at`` on that is not within a word."""
    while at < len(data):
        gaps = np.flatnonzero(~inside(data[at : at + CHUNK_BYTES]))
        if len(gaps):
            return at + int(gaps[0])
        at += CHUNK_BYTES
    return len(data)


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, begins)``: the words one after the other with one space after
    each, and where each begins."""
    size = ends - starts + 1
    begins = np.cumsum(size) - size
    source = np.arange(int(size.sum())) + np.repeat(starts - begins, size)
    joined = data.take(source, mode="clip")
    joined[begins + size - 1] = 32
    return joined, begins


def sums_of(words: np.ndarray) -> np.ndarray:
    """Prefix sums over a hash of each word, from which :func:`span_hashes` reads
    the Rabin-Karp hash of any run of words."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words)), out=sums[1:])
    return sums
