"""Ranked search over documents, many queries at once.

The index is partitioned by term: each term has an owner, rare terms the first
and common ones the last. The documents are dealt into shards. For each shard a
bundle per query travels from owner to owner. It carries the query's terms and
the scores so far of the documents that can still get into the result; each
owner adds what its terms contribute. After each stage the best partial scores
of a query set a threshold, and documents that can't reach it any more leave the
bundle. No document of the final ranking is lost that way, since terms only add.

Scores are whole numbers, so they don't depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.llm.textkit import fold_bytes, rolling_sums, span_hashes, term_bytes, text_of, word_slices
from mutegate.session import materialize

DEPTH = 10  # documents per query
OWNERS = 4
OWNER_WEIGHT = 2303  # a term ten times as rare weighs so much more
SHARD = 1 << 14  # documents whose scores a task holds at once
BLOCK = 500  # queries whose scores a task holds at once
FILTER_BITS = 22
NO_ID = (1 << 63) - 1  # a null id comes after all others
BUNDLE = """shard long, block long, query long, terms array<struct<term:long,weight:long,most:long,owner:int>>,
    docs array<struct<row:long,doc_id:long,score:long>>, best array<long>"""
TERM = pa.struct([("term", pa.int64()), ("weight", pa.int64()), ("most", pa.int64()), ("owner", pa.int32())])
DOC = pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _count_terms(wanted: np.ndarray | None):
    """Count the terms of each text: all of them, or those whose hash begins
    with bits that are set in ``wanted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.zeros(len(batch), np.int64)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for words in word_slices(batch.column("text"), term_bytes):
                terms = np.diff(words.first)
                length[words.row : words.row + len(terms)] += terms
                hashes = span_hashes(rolling_sums(fold_bytes(words.data)), words.starts, words.ends)
                text = np.repeat(np.arange(words.row, words.row + len(terms)), terms)
                if wanted is not None:
                    hit = wanted[hashes >> np.uint64(64 - FILTER_BITS)]
                    text, hashes = text[hit], hashes[hit]
                found.append((text, hashes))
            text, hashes = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
            times = np.diff(np.append(new, len(text)))
            offsets = np.searchsorted(text[new], np.arange(len(batch) + 1))
            pairs = pa.StructArray.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array(times)], ["term", "times"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
            yield pa.record_batch([batch.column("id"), pa.array(length), lists], ["id", "length", "terms"])

    return count


def _term_counts(texts: DataFrame, id_col: str, wanted: np.ndarray | None, name: str) -> DataFrame:
    """``row, id, length, terms``: written, so that row numbers stay."""
    texts = texts.select(F.col(id_col).cast("long").alias("id"), text_of("text").alias("text"))
    counts = texts.mapInArrow(_count_terms(wanted), "id long, length long, terms array<struct<term:long,times:long>>")
    return materialize(counts.withColumn("row", F.monotonically_increasing_id()), name)


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bit for each beginning of a term's hash: at most ``2**FILTER_BITS``
    numbers reach the driver, whatever the queries hold. Terms that pass by
    chance are left out by the join with the query terms."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    start = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    for row in terms.select(start.alias("start")).distinct().toLocalIterator():
        bits[row.start] = True
    return bits


def _serve(owner: int, depth: int):
    """Add the contributions of an owner's terms to the bundles of a shard."""
    final = owner == OWNERS - 1

    def serve(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        row, doc_id, term, part = (postings.column(c).to_numpy() for c in ("row", "doc_id", "term", "part"))
        carried = bundles.column("docs").combine_chunks()
        held = carried.flatten()
        held_row, held_id, held_score = (held.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        cuts = np.append(0, np.cumsum(carried.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        rows, at = np.unique(np.concatenate([row, held_row]), return_index=True)
        ids = np.concatenate([doc_id, held_id])[at]
        place, held_place = np.searchsorted(rows, row), np.searchsorted(rows, held_row)

        order = np.argsort(term, kind="stable")
        place, part = place[order], part[order]
        names, begins = np.unique(term[order], return_index=True)
        spans = dict(zip(names.tolist(), zip(begins.tolist(), np.append(begins[1:], len(term)).tolist())))

        lists, tops = [], []
        limits = bundles.column("limit").fill_null(0).to_pylist()
        for i, (terms, limit) in enumerate(zip(bundles.column("terms").to_pylist(), limits)):
            score = np.zeros(len(rows), np.int64)
            mine = slice(cuts[i], cuts[i + 1])
            score[held_place[mine]] = held_score[mine]
            for t in terms:
                if t["owner"] == owner and t["term"] in spans:
                    span = slice(*spans[t["term"]])
                    score[place[span]] += t["weight"] * part[span]
            rest = sum(t["weight"] * t["most"] for t in terms if t["owner"] > owner)
            found = np.flatnonzero(score)
            if len(found) > depth:
                limit = max(limit, int(np.partition(score[found], -depth)[-depth]))
            found = found[score[found] + rest >= limit]
            found = found[np.lexsort((ids[found], -score[found]))]
            if final:
                found = found[:depth]
            tops.append(pa.array(score[found[:depth]]))
            lists.append(pa.StructArray.from_arrays([pa.array(c[found]) for c in (rows, ids, score)], fields=list(DOC)))
        return pa.table({
            **{c: bundles.column(c) for c in ("shard", "block", "query")},
            "terms": bundles.column("terms").cast(pa.list_(TERM)),
            "docs": _list_array(lists, DOC),
            "best": _list_array(tops, pa.int64()),
        })

    return serve


def _list_array(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays([pa.array([], kind), *parts]))


def _each_of(n: int) -> Column:
    """A row for each number from 0 to ``n - 1``."""
    return F.explode(F.expr(f"sequence(0L, {n - 1}L)"))


def search(docs: DataFrame, queries: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The ``depth`` best rows of ``docs`` (``doc_id``, ``text``) for each row of
    ``queries`` (``item_id``, ``text``): ``item_id, rank, doc_id, score``.

    Rare terms count more, further occurrences less, and long documents less.
    Equal scores rank by id, null ids last. Only documents with a score above 0
    are returned, so a null or empty query, one without a known term, and an
    empty table give no rows. Repeated rows of ``docs`` count as documents, and
    repeated rows of ``queries`` are answered one by one. Other columns are not
    read."""
    asked = _term_counts(queries, "item_id", None, "query_terms")
    asked_terms = asked.select("row", F.explode("terms").alias("t")).select("row", "t.term", "t.times")
    index = _term_counts(docs, "doc_id", _filter_of(asked_terms), "document_terms")
    totals = index.agg(F.count_if(F.col("length") > 0).alias("n"), F.sum("length").alias("l"), F.count("*").alias("rows")).first()
    shards, blocks = -(-totals["rows"] // SHARD) or 1, -(-asked.count() // BLOCK) or 1

    # Each document's contribution per unit of a term's weight.
    size = F.lit(25) + F.expr(f"(75 * length * {totals['n']}L) div {max(totals['l'] or 0, 1)}L")
    found = index.select("row", F.coalesce("id", F.lit(NO_ID)).alias("doc_id"), size.alias("size"), F.explode("terms").alias("t"))
    found = found.select("row", "doc_id", "t.term", F.expr("(1000000000 * t.times) div (1000 * t.times + 8 * size)").alias("part"))
    found = found.join(asked_terms.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2 * F.lit(totals["n"]) + 2) / (2 * F.count("*") + 1)))
    terms = found.groupBy("term").agg(weight.alias("weight"), F.max("part").alias("most"))
    owner = F.greatest(F.lit(0), OWNERS - 1 - F.expr(f"weight div {OWNER_WEIGHT}")).cast("int")
    terms = materialize(terms.where("weight > 0").withColumn("owner", owner), "term_weights")

    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")
    block = _each_of(blocks).alias("block")
    postings = found.join(terms.select("term", "owner"), "term").select("*", shard, block)
    postings = materialize(postings.repartition("owner", "shard"), "postings")

    # Bundles start without documents, one per query and shard.
    weighed = asked_terms.join(terms, "term").groupBy(F.col("row").alias("query")).agg(
        F.collect_list(F.struct("term", (F.col("weight") * F.col("times")).alias("weight"), "most", "owner")).alias("terms")
    )
    each_shard = _each_of(shards).alias("shard")
    none = F.expr("cast(array() as array<struct<row:long,doc_id:long,score:long>>)").alias("docs")
    bundles = weighed.select(each_shard, F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"), "query", "terms", none)
    limits = weighed.select("query", F.lit(0).cast("long").alias("limit"))
    by_query = Window.partitionBy("query")
    for number in range(OWNERS):
        left = bundles.join(limits, "query", "left").groupBy("shard", "block")
        right = postings.where(F.col("owner") == number).groupBy("shard", "block")
        bundles = materialize(left.cogroup(right).applyInArrow(_serve(number, depth), BUNDLE), "bundles")
        best = bundles.select("query", F.explode("best").alias("limit"))
        nth = F.row_number().over(by_query.orderBy(F.desc("limit")))
        limits = best.withColumn("nth", nth).where(F.col("nth") <= depth).where(F.col("nth") == depth).drop("nth")
        bundles = bundles.drop("best")

    ranked = bundles.select("query", F.explode("docs").alias("d")).select("query", "d.doc_id", "d.score")
    rank = F.row_number().over(by_query.orderBy(F.desc("score"), "doc_id"))
    ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= depth)
    ranked = ranked.join(asked.select(F.col("row").alias("query"), F.col("id").alias("item_id")), "query")
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each ``benchmark`` item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
