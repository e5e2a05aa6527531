"""Passages of 200 bytes or more that occur twice are cut out everywhere.

The corpus is parsed into phrases by rolling hashes. The trigger of a window of
200 bytes is the place in it with the smallest hash of the next 96 bytes; the
windows that share a trigger form a phrase. The cuts depend on content alone,
so a repeated window lies in phrases with equal triggers wherever it occurs.

1. The dictionary holds each distinct phrase once, with how often it occurs.
   All windows of a phrase that occurs twice are repeats. That settles the
   inside of long repeats without a look at single windows.
2. What is left are the ends of repeats, where different phrases share a
   trigger. Only these phrases are cut from the texts. The suffixes that begin
   in them are put into one order and neighbours with equal 200 bytes found.
   Where very many phrases share a trigger, as around a common footer, their
   windows are spread over all tasks by hash and counted.
3. Each document merges its repeated spans and hashes the bytes that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.llm.textkit import byte_chunks, rolling_sums, span_hashes, text_of
from mutegate.session import materialize

LENGTH = 200  # bytes of the shortest repeat
TRIGGER = 96  # bytes that are hashed to place a trigger
PLACES = LENGTH - TRIGGER + 1  # of a trigger within a window
GROUP_BYTES = 1 << 20
CROWD = 2_000  # phrases with one trigger, from which on their windows are spread


def parse_phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, first, last, trigger, phrase)`` of all phrases of a chunk:
    the places of the first and last window in the text, the hash of the
    trigger's bytes and that of all bytes from the first to the last window."""
    n = len(data) - LENGTH + 1  # windows, those across texts included
    none = np.zeros(0, np.int64)
    if n <= 0:
        return (none,) * 5
    sums = rolling_sums(data)
    at = np.arange(len(data) - TRIGGER + 1)
    hashes = span_hashes(sums, at, at + TRIGGER)
    # Smallest hash of each window, the leftmost of equals: hash and place in
    # one number, and the minimum of the two halves that a block edge cuts.
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    ranked = np.full(-(-len(hashes) // PLACES) * PLACES, np.iinfo(np.uint64).max)
    ranked[: len(hashes)] = (hashes & ~low) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, PLACES)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    trigger = (np.minimum(behind[:n], ahead[PLACES - 1 : PLACES - 1 + n]) & low).astype(np.int64)

    size = np.diff(offsets)
    text = np.repeat(np.arange(len(size)), np.maximum(size - LENGTH + 1, 0))
    if not len(text):
        return (none,) * 5
    begins = np.cumsum(np.maximum(size - LENGTH + 1, 0)) - np.maximum(size - LENGTH + 1, 0)
    window = offsets[text] + np.arange(len(text)) - begins[text]
    trigger = trigger[window]
    cut = np.flatnonzero(np.append(True, (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])))
    first, last = window[cut], window[np.append(cut[1:], len(window)) - 1]
    phrase = span_hashes(sums, first, last + LENGTH)
    start = offsets[text[cut]]
    return text[cut], first - start, last - start, hashes[trigger[cut]].view(np.int64), phrase.view(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("row_key")
        for row, data, offsets in byte_chunks(batch.column("text")):
            text, first, last, trigger, phrase = parse_phrases(data, offsets)
            columns = [keys.take(pa.array(text + row)), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
            yield pa.record_batch(
                [*columns, pa.array(trigger), pa.array(phrase)], ["row_key", "first", "last", "trigger", "phrase"]
            )


def _cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed phrases of each text."""
    for batch in batches:
        rows = []
        for key, text, phrases in zip(*(batch.column(c).to_pylist() for c in ("row_key", "text", "phrases"))):
            data = text.encode()
            rows += [(p["trigger"], key, p["first"], data[p["first"] : p["last"] + LENGTH]) for p in phrases]
        trigger, key, first, piece = zip(*rows) if rows else ((),) * 4
        yield pa.record_batch(
            [pa.array(trigger, pa.int64()), pa.array(key, pa.int64()), pa.array(first, pa.int32()), pa.array(piece, pa.binary())],
            ["trigger", "row_key", "first", "piece"],
        )


def _windows_of(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(piece, place, hash)`` of all windows of the pieces."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    windows = np.array([len(p) - LENGTH + 1 for p in pieces])
    begins = np.cumsum([0, *map(len, pieces)])[:-1]
    piece = np.repeat(np.arange(len(pieces)), windows)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[piece] + within
    return piece, within, span_hashes(rolling_sums(data), at, at + LENGTH)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), CROWD):
            part = batch.slice(row, CROWD)
            piece, within, window = _windows_of(part.column("piece").to_pylist())
            trigger, key, first = (part.column(c).take(pa.array(piece)) for c in ("trigger", "row_key", "first"))
            at = pa.array(first.to_numpy() + within, pa.int32())
            yield pa.record_batch(
                [trigger, pa.array(window.view(np.int64)), key, first, at], ["trigger", "window", "row_key", "first", "at"]
            )


def _repeats_in(pieces: list[bytes], keys: list[int], firsts: list[int]) -> pa.RecordBatch:
    """Spans of the pieces whose windows stand next to an equal one in the
    order of all suffixes that begin in a window."""
    piece, within, suffix = _windows_of(pieces)
    order = np.argsort(suffix)
    same = suffix[order][1:] == suffix[order][:-1]
    repeated = np.zeros(len(suffix), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    hit = np.flatnonzero(repeated)
    cut = np.append(True, (np.diff(hit) != 1) | (np.diff(piece[hit]) != 0))[: len(hit)]
    first = hit[cut]
    last = hit[np.append(np.flatnonzero(cut)[1:], len(hit)) - 1] if len(hit) else hit
    own = piece[first]
    place = np.array(firsts, np.int64)[own]
    return pa.record_batch(
        [
            pa.array(np.array(keys, np.int64)[own]),
            pa.array(place + within[first], pa.int32()),
            pa.array(place + within[last] + LENGTH, pa.int32()),
        ],
        ["row_key", "begin", "end"],
    )


def _match_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by trigger. Whole groups are matched together, as many
    as make up about a megabyte."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= GROUP_BYTES and row[0] != held[-1][0]:
                yield _repeats_in([r[3] for r in held], [r[1] for r in held], [r[2] for r in held])
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield _repeats_in([r[3] for r in held], [r[1] for r in held], [r[2] for r in held])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, at, removed, count = text.encode(), hashlib.sha256(), 0, 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                if begin > at or not count:
                    kept.update(data[at:begin])
                    count += 1
                    at = begin
                removed += max(end - at, 0)
                at = max(at, end)
            kept.update(data[at:])
            rows.append((len(data), removed, count, kept.hexdigest()))
        columns = [pa.array(c) for c in zip(*rows)]
        yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _spread_repeats(pieces: DataFrame) -> DataFrame:
    """As :func:`_match_suffixes`, however many pieces share a trigger."""
    schema = "trigger long, window long, row_key long, first int, at int"
    windows = materialize(pieces.mapInArrow(_windows, schema), "crowded_windows")
    twice = windows.groupBy("trigger", "window").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    # Windows of one phrase begin so close together that their bytes touch.
    runs = windows.join(twice, ["trigger", "window"]).groupBy("row_key", "first")
    return runs.agg(F.min("at").alias("begin"), (F.max("at") + LENGTH).alias("end")).drop("first")


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256`` of the text without every byte that lies
    in a repeated string of 200 bytes.

    Repeats are judged on the texts as they came, within a document as well as
    between them, and never reach over its end. Null texts count as empty;
    shorter ones stay whole. Rows that share id and text are repeats of each
    other. An empty table gives an empty result. Other columns are not read.
    ``crowd`` decides on how the work is spread, not on the result."""
    text = text_of("text")
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("row_key"), text.alias("text"))
    schema = "row_key long, first int, last int, trigger long, phrase long"
    phrases = rows.select("row_key", "text").mapInArrow(_phrases, schema)

    dictionary = phrases.groupBy("trigger", "phrase").agg(F.count("*").alias("times"))
    dictionary = materialize(dictionary, "phrases")
    shared = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases"), F.sum("times").alias("all"))
    shared = shared.where("all > 1").select(
        "trigger", (F.col("phrases") > 1).alias("mixed"), (F.col("phrases") > crowd).alias("crowded")
    )
    known = dictionary.join(shared, "trigger").where("times > 1 or mixed")
    known = materialize(known, "shared_phrases")
    occurrences = materialize(phrases.join(known, ["trigger", "phrase"]), "phrase_occurrences")
    whole = occurrences.where("times > 1")
    whole = whole.select("row_key", F.col("first").alias("begin"), (F.col("last") + LENGTH).alias("end"))

    def cut_out(chosen: DataFrame) -> DataFrame:
        # One occurrence of each phrase stands for all in the comparison.
        ends = chosen.groupBy("trigger", "phrase").agg(F.min(F.struct("row_key", "first", "last")).alias("at"))
        ends = ends.groupBy("at.row_key").agg(F.collect_list(F.struct("trigger", "at.first", "at.last")).alias("phrases"))
        pieces = rows.join(ends.withColumnRenamed("row_key", "_key"), F.col("row_key") == F.col("_key"))
        pieces = pieces.select("row_key", "text", "phrases")
        return pieces.mapInArrow(_cut_phrases, "trigger long, row_key long, first int, piece binary")

    pieces = cut_out(occurrences.where("mixed and not crowded")).repartition("trigger").sortWithinPartitions("trigger")
    partly = materialize(pieces.mapInArrow(_match_suffixes, "row_key long, begin int, end int"), "partial_repeats")
    crowded = occurrences.where("crowded")
    if not crowded.isEmpty():
        partly = partly.union(materialize(_spread_repeats(cut_out(crowded)), "crowded_repeats"))

    spans = whole.union(partly).groupBy(F.col("row_key").alias("_key"))
    spans = spans.agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    cut = rows.join(spans, F.col("row_key") == F.col("_key"), "left").select("doc_id", "text", "spans")
    return cut.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats other text, and what is left of it."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
