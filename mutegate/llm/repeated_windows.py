"""Word passages that an earlier document holds too are cut out.

Every run of 13 consecutive words of a document is a window. Its words are
removed when the same window also starts in a document with a smaller id, so
that one document keeps each passage.

1. Each window has an anchor: the smallest hash of the six-word runs in it.
   Equal windows have equal anchors. Neighbouring windows mostly share theirs, and
   form a stretch, so there are a fifth as many rows as windows. Stretches whose
   anchor occurs in one document only can't hold a repeat.
2. All windows of a stretch repeat if the same stretch stands in an earlier
   document. That settles the inside of long repeats. At their ends different
   stretches share an anchor. Of these the windows are looked at one by one, for
   the first document of each stretch.
3. The Rabin-Karp hashes of these windows are grouped in Spark, which gives the
   smallest id that holds each.
4. Each document merges its repeated windows into intervals of words and
   hashes the words that remain.

All groups are aggregated before they are shuffled, so a passage that many
documents share does not meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.llm.textkit import (
    Words, join_words, rolling_sums, span_hashes, sums_of, text_of, word_bytes, word_slices,
)
from mutegate.session import materialize

LENGTH = 13  # words of a window
ANCHOR = 6  # words of an anchor
NO_ID = (1 << 63) - 1  # a null id comes after all others


def _windows_of(words: Words) -> tuple[np.ndarray, ...]:
    """``(text, place, first, anchor, sums)`` of all windows: the place is the
    number of words before it in the text, ``first`` its first word in the slice,
    and ``sums`` give the hash of any run of the slice's words."""
    counts = np.maximum(np.diff(words.first) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = words.first[text] + within
    sums = sums_of(span_hashes(rolling_sums(words.data), words.starts, words.ends))
    if not len(text):
        return text, within, first, np.zeros(0, np.int64), sums
    each = np.arange(len(sums) - ANCHOR)
    low = span_hashes(sums, each, each + ANCHOR)
    # The minimum of 8 neighbours, in three doublings.
    for step in (1, 2, 4):
        low = np.minimum(low[:-step], low[step:])
    return text, within + words.at, first, low[first].view(np.int64), sums


def _at(batch: pa.RecordBatch, rows: pa.Array, place: np.ndarray) -> pa.Array:
    """A place in a text, with the text's version in the upper bits."""
    return pa.array((batch.column("version").take(rows).to_numpy().astype(np.int64) << 32) | place)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of windows with one anchor, with a hash of all its
    words."""
    for batch in batches:
        for words in word_slices(batch.column("text"), word_bytes, LENGTH - 1):
            text, place, first, anchor, sums = _windows_of(words)
            cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(text)])
            last = np.append(cut[1:], len(text))[: len(cut)] - 1
            stretch = span_hashes(sums, first[cut], first[last] + LENGTH).view(np.int64)
            rows = pa.array(text[cut] + words.row)
            columns = [batch.column("rank_id").take(rows), pa.array(anchor[cut]), pa.array(stretch), _at(batch, rows, place[cut])]
            yield pa.record_batch([*columns, pa.array(last - cut, pa.int32())], ["rank_id", "anchor", "stretch", "at", "more"])


class _Spans:
    """Spans of places per row of a batch, read from a list column."""

    def __init__(self, col: pa.ListArray):
        lengths = col.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        spans = col.flatten()
        self.ends = np.cumsum(lengths)
        self.begins = self.ends - lengths
        self.first = spans.field("at").to_numpy(zero_copy_only=False) & ((1 << 32) - 1)
        self.last = self.first + spans.field("more").to_numpy(zero_copy_only=False)

    def cover(self, words: Words, reach: int) -> np.ndarray:
        """Which words of the slice lie in a span that is made ``reach`` words
        longer at its end."""
        texts = len(words.first) - 1
        mine = slice(int(self.begins[words.row]), int(self.ends[words.row + texts - 1]))
        text = np.repeat(np.arange(texts), (self.ends - self.begins)[words.row : words.row + texts])
        low, high = words.first[text], words.first[text + 1]
        steps = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(steps, np.clip(low + self.first[mine] - words.at, low, high), 1)
        np.add.at(steps, np.clip(low + self.last[mine] + 1 + reach - words.at, low, high), -1)
        return np.cumsum(steps)[:-1] > 0


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text that start in its listed spans."""
    for batch in batches:
        spans = _Spans(batch.column("spans"))
        for words in word_slices(batch.column("text"), word_bytes, LENGTH - 1):
            text, place, first, anchor, sums = _windows_of(words)
            chosen = spans.cover(words, 0)[first]
            window = span_hashes(sums, first[chosen], first[chosen] + LENGTH).view(np.int64)
            rows = pa.array(text[chosen] + words.row)
            columns = [batch.column("rank_id").take(rows), pa.array(anchor[chosen]), pa.array(window)]
            yield pa.record_batch([*columns, _at(batch, rows, place[chosen])], ["rank_id", "anchor", "window", "at"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = _Spans(batch.column("spans"))
        n_words, n_kept = np.zeros((2, len(batch)), np.int64)
        kept = [hashlib.sha256() for _ in range(len(batch))]
        for words in word_slices(batch.column("text"), word_bytes):
            stays = ~spans.cover(words, LENGTH - 1)
            joined, begins = join_words(words.data, words.starts[stays], words.ends[stays])
            begins = np.append(begins, len(joined))
            first = np.concatenate([[0], np.cumsum(stays)])[words.first]
            for i, (a, b) in enumerate(zip(first[:-1], first[1:]), words.row):
                if a < b:
                    kept[i].update(b" " if n_kept[i] else b"")
                    kept[i].update(joined[begins[a] : begins[b] - 1])
                    n_kept[i] += b - a
            n_words[words.row : words.row + len(first) - 1] += np.diff(words.first)
        columns = [pa.array(n_words), pa.array(n_words - n_kept), pa.array([h.hexdigest() for h in kept])]
        yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _with_spans(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``rows`` with the listed spans of each: ``at`` and how many windows
    ``more`` begin right after it."""
    version = F.shiftright("at", 32).cast("int").alias("version")
    spans = found.groupBy("rank_id", version).agg(F.collect_list(F.struct("at", "more")).alias("spans"))
    return rows.join(spans, ["rank_id", "version"], how)


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_words,
    n_removed, kept_sha256`` of the words that stay, joined by one space.

    A word goes when it lies in 13 consecutive words that also start in a
    document with a smaller id, judged on the texts as they came. Null and
    empty texts have no words; texts of fewer than 13 stay whole. Rows that
    share an id never remove each other's words, and a null id counts as larger
    than all others. An empty table gives an empty result. Other columns are
    not read."""
    text = text_of("text")
    doc_id = F.col("doc_id").cast("long")
    rank_id = F.coalesce(doc_id, F.lit(NO_ID)).alias("rank_id")
    # Rows that share an id are told apart by 24 bits of their text's hash.
    version = F.shiftrightunsigned(F.hash(text), 8).alias("version")
    rows = docs.select(doc_id.alias("doc_id"), rank_id, version, text.alias("text"))

    stretches = rows.drop("doc_id").mapInArrow(_stretches, "rank_id long, anchor long, stretch long, at long, more int")
    shared = stretches.groupBy("anchor").agg(
        F.min("rank_id").alias("least"), F.max("rank_id").alias("most"), F.min("stretch").alias("one"), F.max("stretch").alias("other")
    )
    shared = shared.where("least < most").select("anchor", (F.col("one") != F.col("other")).alias("mixed"))
    found = materialize(stretches.join(materialize(shared, "shared_anchors"), "anchor"), "shared_stretches")
    # Owners are written before each join, so that Spark can split what very many
    # texts hold over several tasks.
    owners = materialize(found.groupBy("anchor", "stretch").agg(F.min("rank_id").alias("owner")), "stretch_owners")
    found = found.join(owners, ["anchor", "stretch"]).where("owner < rank_id or mixed")
    found = materialize(found.select("rank_id", "at", "more", (F.col("owner") < F.col("rank_id")).alias("repeated")), "stretches")

    windows = _with_spans(rows.drop("doc_id"), found.where("not repeated"), "inner")
    windows = windows.mapInArrow(_candidates, "rank_id long, anchor long, window long, at long")
    windows = materialize(windows, "possible_windows")
    owners = windows.groupBy("anchor", "window").agg(F.min("rank_id").alias("owner"), F.count("*").alias("times"))
    owners = materialize(owners.where("times > 1").drop("times"), "window_owners")
    repeats = windows.join(owners, ["anchor", "window"]).where("owner < rank_id")
    repeats = repeats.select("rank_id", "at", F.lit(0).alias("more")).union(found.where("repeated").drop("repeated"))

    cut = _with_spans(rows, repeats, "left").select("doc_id", "text", "spans")
    return cut.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeated_windows_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one holds, and what is left."""
    return remove_repeated_windows(spark.read.parquet(f"{tables_dir}/documents.parquet"))
