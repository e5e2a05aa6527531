"""Draws documents that resemble a target text collection.

The features of a text are its runs of one to three terms, counted in a fixed
number of buckets by the CRC-32 of their bytes. A bucket gains by being more
frequent in the target than in the documents; a document's weight is the sum
over its features. Gumbel noise, fixed by seed and id, turns the highest scores
into a draw without replacement in proportion to the exponential weights.

A CRC is linear: each byte contributes a word that depends on its value and its
distance from the end only, and the length adds a constant. All features of a
megabyte of text are thus XORs over spans of looked-up contributions.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.llm.textkit import fold_bytes, join_words, term_bytes, text_of, word_slices
from mutegate.session import materialize

LONGEST = 3  # terms in a feature
BUCKETS = 10_000
SPAN = 256  # distances in the table; longer features are folded in blocks of it
PERCENT = 5
LEAST_TERMS = 20
SEED = 42


@cache
def _contributions() -> np.ndarray:
    """What a byte at a distance from the end adds to a CRC, at index
    ``distance * 256 + byte``."""
    nothing = zlib.crc32(b"\0")
    table = np.zeros((SPAN, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ nothing for b in range(256)]
    for distance in range(1, SPAN):
        before = table[distance - 1]
        table[distance] = (before >> 8) ^ table[0][before & 255]
    return table.ravel()


def _after_span(crcs: np.ndarray) -> np.ndarray:
    """What is left of earlier contributions ``SPAN`` bytes further on."""
    table = _contributions().reshape(SPAN, 256)
    return (
        table[SPAN - 1][crcs & 255]
        ^ table[SPAN - 2][(crcs >> 8) & 255]
        ^ table[SPAN - 3][(crcs >> 16) & 255]
        ^ table[SPAN - 4][crcs >> 24]
    )


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """The CRC of as many zero bytes."""
    known = np.zeros(SPAN, np.uint32)
    for n in range(1, SPAN):
        known[n] = zlib.crc32(b"\0", int(known[n - 1]))
    found = known[np.minimum(lengths, SPAN - 1)]
    long = np.flatnonzero(lengths >= SPAN)
    if len(long):
        distinct, which = np.unique(lengths[long], return_inverse=True)
        found[long] = np.array([zlib.crc32(bytes(int(n))) for n in distinct], np.uint32)[which]
    return found


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span. Spans must be in order, not empty, and at least a
    byte apart from each other and from the end of ``data``."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    # Distance from the end of the span that a byte lies in; between spans it
    # is of no account.
    last = np.repeat((ends - 1).astype(np.int32), np.diff(ends, prepend=0))
    distance = (last - np.arange(len(last), dtype=np.int32)) & (SPAN - 1)
    each = _contributions()[(distance << 8) | data[: len(last)]]
    each = np.append(each, np.uint32(0))
    blocks = (ends - starts + SPAN - 1) // SPAN
    if blocks.max() == 1:
        crcs = np.bitwise_xor.reduceat(each, np.column_stack([starts, ends]).ravel())[::2]
    else:
        # The first block of a span is the short one; one more entry per span
        # takes up the bytes between spans.
        head = np.cumsum(blocks + 1) - blocks - 1
        span = np.repeat(np.arange(len(starts)), blocks + 1)
        block = np.arange(len(span)) - head[span]
        cuts = np.maximum(ends[span] - (blocks[span] - block) * SPAN, starts[span])
        folded = np.bitwise_xor.reduceat(each, cuts)
        crcs = folded[head]
        for n in range(1, int(blocks.max())):
            more = np.flatnonzero(blocks > n)
            crcs[more] = _after_span(crcs[more]) ^ folded[head[more] + n]
    return crcs ^ _length_constants(ends - starts)


def feature_buckets(col: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, terms of each text, text of each feature, bucket of each
    feature)`` for some texts at a time; a long text comes more than once."""
    for words in word_slices(col, term_bytes, LONGEST - 1):
        n = len(words.starts)
        terms = np.diff(words.first)
        text = np.repeat(np.arange(len(terms)), terms)
        data, begins = join_words(fold_bytes(words.data), words.starts, words.ends)
        ends = begins + words.ends - words.starts
        data = np.append(data, np.uint8(32))
        texts, crcs = [], []
        for length in range(1, LONGEST + 1):
            for phase in range(length):
                head = np.arange(phase, n - length + 1, length)
                tail = head + length - 1
                own = (text[head] == text[tail]) & (tail >= words.seen)
                head, tail = head[own], tail[own]
                texts.append(text[head])
                crcs.append(span_crcs(data, begins[head], ends[tail]))
        terms[:1] -= words.seen
        yield words.row, terms, np.concatenate(texts), np.concatenate(crcs) % BUCKETS


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, _, buckets in feature_buckets(batch.column("text")):
            counts += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(found), pa.array(counts[found])], ["bucket", "features"])


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``bucket, features`` over all texts, buckets without features left out."""
    counts = texts.select(text_of("text").alias("text")).mapInArrow(_count_buckets, "bucket long, features long")
    return counts.groupBy("bucket").agg(F.sum("features").alias("features"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """What a feature in each bucket adds to a document's weight. The driver
    holds one number per bucket, however many texts there are."""
    ours, theirs = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for counts, texts in ((ours, docs), (theirs, target)):
        for row in bucket_counts(texts).collect():
            counts[row.bucket] = row.features
    here, there = int(ours.sum()) + BUCKETS, int(theirs.sum()) + BUCKETS
    ratios = ((int(t) + 1) * here / ((int(s) + 1) * there) for s, t in zip(ours, theirs))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, len(batch)), np.int64)
            for row, terms, text, buckets in feature_buckets(batch.column("text")):
                part = sums[:, row : row + len(terms)]
                part[0] += terms
                part[1] += np.bincount(text, minlength=len(terms))
                # Whole numbers far below 2**53, so that doubles add exactly.
                part[2] += np.bincount(text, gains[buckets], len(terms)).astype(np.int64)
            columns = [batch.column("doc_id"), *map(pa.array, sums)]
            yield pa.record_batch(columns, ["doc_id", "n_terms", "n_features", "weight"])

    return weigh


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_features,
    weight, score, rank``. ``rank`` counts the drawn documents from 1, highest
    score first and smaller ids first among equals; it is null for the rest.
    Of the documents with at least 20 terms, ``percent`` in a hundred are drawn
    to resemble ``target`` (``text``).

    Null and empty texts have no features, weight 0, and are never drawn. A null
    id draws its noise from an empty id and comes last among equals. Repeated
    rows have equal scores and ranks of their own. An empty table gives an empty
    result; an empty target makes all documents nearly alike. Other columns are
    not read."""
    texts = docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text"))
    schema = "doc_id long, n_terms long, n_features long, weight long"
    scored = texts.mapInArrow(_weigh(bucket_gains(docs, target)), schema)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = scored.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_terms") >= LEAST_TERMS).alias("fit")
    )

    # A sort over all tasks: written once, each row knows its part and its
    # place in it, and the parts before it are counted.
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    parted = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    parted = materialize(parted.withColumn("place", F.monotonically_increasing_id()), "importance_order")
    part = F.shiftright("place", 33)
    parts = parted.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("fit").alias("fits"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    drawn = F.floor(F.sum("fits").over(Window.partitionBy()) * percent / 100)
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"), drawn.alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = parted.withColumn("part", part).join(F.broadcast(parts), "part")  # one row per task
    rank = F.when(F.col("fit") & (rank <= F.col("drawn")), rank).cast("long")
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of ``documents``, drawn to resemble the ``benchmark`` texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return resample_towards(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
