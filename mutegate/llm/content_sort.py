"""Exact duplicates by sorting content.

Texts are equal when they are identical after lower-casing A-Z. Rows are
range-partitioned by the first characters of the normalised text and a digest
of the whole, with splitters that Spark samples; each partition is sorted
externally, so equal texts stand next to each other, and neighbours are
compared in full. The row with the largest id of each run stays.

The id is the last sort key, so a text that a third of all rows share is cut
over as many partitions as it needs. Runs that touch a partition's edge are
then stitched through a table with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.llm.textkit import fold_ascii, keep_one_row_each, text_of
from mutegate.session import materialize

# Characters of the text in the sort key. Splitters are sampled to the driver,
# so the key must be short; the digest orders texts that begin alike.
KEY_CHARS = 32

_RUNS = (
    "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, part int, run int, edge_text string"
)


def _runs_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours of one sorted partition and number its runs.

    Of a run that is still open only the ids are held. The first and the last
    run of the partition carry their text: they may go on next door."""
    part = TaskContext.get().partitionId()
    open_ids: list[pa.Array] = []
    open_text = open_sha = None
    run = 0

    def rows(ids, shas, starts, text=None):
        """The runs that begin at ``starts`` (whose last entry is the end);
        ``text`` goes with the first of them."""
        lengths = np.diff(starts)
        leads = np.zeros(len(ids), bool)
        leads[starts[:-1]] = True
        texts = pa.array([text], pa.string())
        return pa.record_batch(
            [
                ids,
                shas,
                ids.take(pa.array(np.repeat(starts[:-1], lengths))),
                pa.array(np.repeat(lengths, lengths), pa.int64()),
                pa.array(leads),
                pa.array(np.full(len(ids), part), pa.int32()),
                pa.array(np.repeat(np.arange(len(lengths)), lengths) + run, pa.int32()),
                pa.concat_arrays([texts, pa.nulls(len(ids) - 1, pa.string())]),
            ],
            names=["doc_id", "text_sha256", "keep_id", "group_size", "kept", "part", "run", "edge_text"],
        )

    def open_run(at_edge: bool):
        ids = pa.concat_arrays(open_ids)
        return rows(ids, pa.repeat(open_sha, len(ids)), np.array([0, len(ids)]), open_text if at_edge else None)

    for batch in batches:
        ids, norm, shas = batch.columns
        n = len(norm)
        if not n:
            continue
        differs = pc.not_equal(norm.slice(1), norm.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        starts = np.array([0, *(np.flatnonzero(differs) + 1), n])
        if open_ids:
            if norm[0].as_py() == open_text:
                open_ids.append(ids.slice(0, starts[1]))
                starts = starts[1:]
                if len(starts) == 1:
                    continue
            yield open_run(at_edge=run == 0)
            run += 1
        done, last = starts[:-1], starts[-2]
        if len(done) > 1:
            a = done[0]
            first_text = norm[a].as_py() if run == 0 else None
            yield rows(ids.slice(a, last - a), shas.slice(a, last - a), done - a, first_text)
            run += len(done) - 1
        open_ids, open_text, open_sha = [ids.slice(last)], norm[last].as_py(), shas[last]
    if open_ids:
        yield open_run(at_edge=True)


def _stitched(runs: DataFrame) -> DataFrame:
    """Join runs that go on over partition edges. The edge table has at most
    two rows per partition, which bounds both its one task and its broadcast."""
    order = Window.orderBy("part", "run")
    edges = runs.where("edge_text is not null").select("part", "run", "keep_id", "group_size", "edge_text")
    goes_on = F.coalesce(F.col("edge_text") == F.lag("edge_text").over(order), F.lit(False))
    edges = edges.withColumn("leads", ~goes_on).withColumn("chain", F.sum(F.when(goes_on, 0).otherwise(1)).over(order))
    chain = Window.partitionBy("chain")
    edges = edges.select(
        F.col("part").alias("_part"),
        F.col("run").alias("_run"),
        "leads",
        F.max("keep_id").over(chain).alias("chain_keep"),
        F.sum("group_size").over(chain).alias("chain_size"),
    )
    at_edge = (runs["part"] == edges["_part"]) & (runs["run"] == edges["_run"])
    return runs.join(F.broadcast(edges), at_edge, "left").select(
        "doc_id",
        F.coalesce("chain_keep", "keep_id").alias("keep_id"),
        F.coalesce("chain_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``keep_id`` (the row that stays), ``group_size``, ``kept``, and
    ``text_sha256`` of the normalised text.

    Null and empty texts are equal. Of rows that also share their id, one
    stays. A null id ranks lowest; a group of null ids only has a null
    ``keep_id``. An empty table gives an empty result. Other columns are not
    read."""
    norm = fold_ascii(text_of("text"))
    keyed = docs.select(F.col("doc_id").cast("long"), norm.alias("norm"), F.sha2(norm, 256).alias("sha"))
    keys = [F.left("norm", F.lit(KEY_CHARS)), F.col("sha"), F.col("doc_id").desc_nulls_last()]
    by_content = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return _stitched(materialize(by_content.mapInArrow(_runs_of_partition, _RUNS), "content_sort"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return keep_one_row_each(docs, find_exact_duplicates(docs).where("kept"), "doc_id")


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies, and which row of each group stays."""
    return find_exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
