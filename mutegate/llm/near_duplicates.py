"""Near duplicates: a Jaccard join on word n-grams.

Texts link when their sets of five-word shingles have a Jaccard similarity of
0.8 or more. Texts with equal sets form a class, which one of them stands for.

1. A pass over the texts leaves a signature of each set: its size, a bitmap
   with about four bits per shingle, and 40 keys of four minimum hashes.
2. Sets that share a key form a tile. Two sets that link miss each other in all
   40 tiles with a probability under one in a billion.
3. In every tile each set is compared with the one that shares most keys with
   others. Sizes, and then the bits that only one bitmap has, bound the overlap
   from above; the pairs that are left are read again and their shingles
   intersected.
4. Tiles that still hold several components compare all their other pairs
   across components, in blocks of bounded size and by size band. Pairs within
   a component need no look: they could not change it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.llm.components import connected_components
from mutegate.llm.textkit import byte_chunks, fold_bytes, keep_one_row_each, mix, rolling_sums, span_hashes, word_spans
from mutegate.session import materialize

WORDS = 5
PERCENT = 80  # least similarity of linked texts
KEYS, HASHES = 40, 4
BITS = 4  # of the bitmap, per shingle
MOST_BITS = 1 << 16
BLOCK = 1000  # sets of a large tile that are compared at once

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, KEYS * HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(11).integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles. A text with
    fewer words than a shingle has one for all of them, and one without words
    has none."""
    for _, data, offsets in byte_chunks(texts):
        data = fold_bytes(data)
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(rolling_sums(data), starts, ends) if len(starts) else np.zeros(0, np.uint64)
        full = len(words) - WORDS + 1
        grams = mix(sum(words[i : i + full] * _PLACES[i] for i in range(WORDS))) if full > 0 else words[:0]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(grams[a : b - WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield words[:0]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle, as 64-bit words; longer sets get wider maps."""
    width = min(max(64, 1 << int(BITS * len(shingles) - 1).bit_length()), MOST_BITS)
    bits = np.zeros(width, bool)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def most_overlap(a: np.ndarray, n_a, b: np.ndarray, n_b):
    """The largest possible intersection of sets with these bitmaps and sizes.
    A bit that only one map has stands for a shingle that only its set has."""
    only_a = np.bitwise_count(a & ~b).sum(-1, dtype=np.int64)
    only_b = np.bitwise_count(b & ~a).sum(-1, dtype=np.int64)
    return np.minimum(n_a - only_a, n_b - only_b)


def may_link(a: np.ndarray, n_a, b: np.ndarray, n_b):
    """Whether sizes and bitmaps leave room for a link. The wider map is folded
    to the width of the other."""
    while a.shape[-1] > b.shape[-1]:
        a = a[..., : a.shape[-1] // 2] | a[..., a.shape[-1] // 2 :]
    while b.shape[-1] > a.shape[-1]:
        b = b[..., : b.shape[-1] // 2] | b[..., b.shape[-1] // 2 :]
    both = most_overlap(a, n_a, b, n_b)
    return 100 * both >= PERCENT * (n_a + n_b - both)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, maps, keys = [], [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            low.append(shingles.sum(dtype=np.uint64))
            high.append(mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
            if len(shingles):
                least = np.full(KEYS * HASHES, np.iinfo(np.uint64).max)
                for part in np.array_split(shingles, len(shingles) // 4096 + 1):
                    least = np.minimum(least, (part[:, None] * _MULTIPLIERS).min(0))
                least = least.reshape(KEYS, HASHES) * _PLACES[:HASHES]
                keys.append(mix(least.sum(1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)).view(np.int64))
                maps.append(bitmap(shingles).tobytes())
            else:
                keys.append(np.zeros(0, np.int64))
                maps.append(b"")
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(low, np.uint64).view(np.int64)),
                pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.array(maps, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["doc_id", "n", "low", "high", "bits", "keys"],
        )


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a table with both signatures that may link."""
    for batch in batches:
        a, b, n_a, n_b = (batch.column(c).to_numpy() for c in ("a", "b", "n_a", "n_b"))
        keep = np.zeros(len(a), bool)
        near = 100 * np.minimum(n_a, n_b) >= PERCENT * np.maximum(n_a, n_b)
        for i in np.flatnonzero(near).tolist():
            one, other = (np.frombuffer(batch.column(c)[i].as_py(), np.uint64) for c in ("bits_a", "bits_b"))
            keep[i] = may_link(one, n_a[i], other, n_b[i])
        yield pa.record_batch([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])


def _pairs_of_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile; each tile's possible pairs across components."""
    rows: list[tuple] = []
    found: tuple[list[int], list[int]] = ([], [])

    def close() -> None:
        if len(rows) < 2:
            return
        ids, component, n, block = (np.array([r[i] for r in rows], np.int64) for i in (3, 4, 5, 6))
        order = np.argsort(n, kind="stable")
        ids, component, n, block = ids[order], component[order], n[order], block[order]
        maps = [np.frombuffer(rows[i][7], np.uint64) for i in order]
        width = np.array([len(m) for m in maps])
        stacked = {w: np.stack([m for m in maps if len(m) == w]) for w in np.unique(width)}
        # Sorted by size, so partners of a set lie right behind it.
        until = np.searchsorted(n, n * 100 // PERCENT, side="right")
        for i in range(len(ids)):
            for w, same in stacked.items():
                begin, end = np.searchsorted(np.flatnonzero(width == w), [i + 1, until[i]])
                if begin == end:
                    continue
                others = np.flatnonzero(width == w)[begin:end]
                fits = may_link(maps[i], n[i], same[begin:end], n[others])
                fits &= component[others] != component[i]
                if rows[0][1] != rows[0][2]:  # a tile of two blocks: pairs within one are another tile's
                    fits &= block[others] != block[i]
                for j in others[fits].tolist():
                    found[0].append(min(ids[i], ids[j]))
                    found[1].append(max(ids[i], ids[j]))

    def taken() -> pa.RecordBatch:
        out = pa.record_batch([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64())], ["a", "b"])
        found[0].clear()
        found[1].clear()
        return out

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and rows[0][:3] != row[:3]:
                close()
                rows.clear()
            rows.append(row)
        yield taken()
    close()
    yield taken()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose shingles overlap enough. Only their texts are read on."""
    pairs = materialize(pairs.distinct(), "possible_pairs")
    wanted = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared_ids")
    texts = docs.join(wanted, docs["doc_id"] == wanted["id"], "left_semi")
    sets = materialize(texts.mapInArrow(_sets, "doc_id long, shingles array<long>"), "compared_sets")
    sets = sets.dropDuplicates(["doc_id"])
    one, other = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    links = pairs.join(one, "a").join(other, "b")
    links = links.where(100 * both >= PERCENT * (F.size("of_a") + F.size("of_b") - both))
    return materialize(links.select("a", "b"), "similar_pairs")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that can be reached
    over links, itself included.

    A-Z are lower-cased; words are separated by ASCII white space. Null texts
    count as empty; texts without words have no shingles and no links. Repeated
    rows are copies of each other. Rows without an id come back without a
    component, and link nothing. Where one id has several texts, one of them is
    compared. An empty table gives an empty result. Other columns are not
    read."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = "doc_id long, n long, low long, high long, bits binary, keys array<long>"
    signed = materialize(docs.mapInArrow(_signatures, signed), "signatures")
    full = signed.where("n > 0 and doc_id is not null")
    classes = full.groupBy("n", "low", "high").agg(F.min("doc_id").alias("id"))
    classes = materialize(classes, "classes")
    own = (F.col("doc_id") == F.col("id")) & (signed["n"] == classes["n"])
    own &= (signed["low"] == classes["low"]) & (signed["high"] == classes["high"])
    sets = signed.join(classes, own).select("id", signed["n"], "bits", "keys").dropDuplicates(["id"])
    sets = materialize(sets, "distinct_sets")
    maps = sets.select("id", "n", "bits")

    members = sets.select("id", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(members.join(sizes, "key"), "shared_keys")
    # Copies of a text share more keys with it than with each other.
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    central = F.min_by("id", F.struct(-F.col("weight"), "id")).alias("first")
    firsts = shared.join(weights, "id").groupBy("key").agg(central)
    tiles = materialize(shared.join(firsts, "key"), "tiles")

    # Each set with the first of its tiles.
    ends = F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b")
    pairs = tiles.where("id <> first").select(*ends).distinct()
    links = _linked(docs, _with_maps(pairs, maps).mapInArrow(_possible_pairs, "a long, b long"))
    found = connected_components(links)

    # All other pairs in tiles that hold several components.
    placed = tiles.where("size > 2 and id <> first").join(found, tiles["id"] == found["node"], "left")
    placed = placed.select("key", "id", "size", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("low <> high").select("key")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = placed.join(mixed, "key").join(maps, "id").withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = ["key", "i", "j"]
    placed = placed.select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "id", "component", "n", "block", "bits",
    )
    possible = placed.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_pairs_of_tiles, "a long, b long")
    more = _linked(docs, possible)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    named = classes.join(found, classes["id"] == found["node"], "left")
    named = named.select("n", "low", "high", F.coalesce("component", "id").alias("component"))
    same = [signed[c] == named[c] for c in ("n", "low", "high")]
    out = signed.select("doc_id", "n", "low", "high").join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", signed["n"].alias("n_shingles"), component.alias("component_id"))


def _with_maps(pairs: DataFrame, maps: DataFrame) -> DataFrame:
    one, other = (maps.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest
    id. Documents without shingles all stay, and so do those without an id."""
    found = find_near_duplicates(docs)
    return keep_one_row_each(docs, found.where("component_id is null or doc_id = component_id"), "doc_id")


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same, as components of linked texts."""
    return find_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
