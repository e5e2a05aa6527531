"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents stand in a shuffled but repeatable order, which is cut
into blocks with equal numbers of words. The mix is a row of slots, and each slot
takes one block. Which source fills a slot follows from the van der Corput
sequence, mapped through the sources' cumulative numbers of slots: every stretch
of the mix has nearly the target weights. A source's slots are ranked, and take
its blocks in turn, starting over when all are used.

Sources have block lengths of their own, so that small ones have many slots too,
but never more than words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutegate.llm.textkit import count_words, text_of
from mutegate.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5  # words in the mix, as a share of all words
MOST_REPEATS = 2.0  # of a source's size
SLOTS = 1_500_000  # slots of the mix, but for the additional ones of small sources
LEAST_SLOTS = 200  # of a source with at least as many words
RUN_LENGTH = 4096  # rows numbered in one window


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order (null last) take the weights in turn. Targets
    are ``weight * level``, but at most ``most`` times the source's size; the
    level is the one at which all targets add up to ``share`` of all words.
    One row per source: the windows over all of them run in one task."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    s = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    s = s.withColumn("cap", F.col("source_size") * F.lit(most)).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of full_at. Were all before this one full,
    # the level would be what is left over the weights that are not yet full.
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
    s = s.withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    s = s.withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    s = s.withColumn("level", F.col("left") / F.col("open"))
    # The first source that stays open has the level of all open ones.
    s = s.withColumn("nth", F.when(F.col("level") <= F.col("full_at"), F.row_number().over(by_fill)))
    level = F.min_by("level", "nth").over(everything)
    s = s.withColumn("target", F.least("cap", F.col("weight") * F.coalesce(level, F.lit(float("inf")))))
    return s.select("source", "source_size", "target")


def _numbered(rows: DataFrame, group: str, cell: str, order: list, size: Column, out: str) -> DataFrame:
    """Add the running total of ``size`` before each row within its group, in
    two levels, so that a hot group is spread over its cells."""
    inside = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(group, cell).agg(F.sum(size).alias("_n"))
    cells = cells.select(group, cell, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    rows = rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return rows.join(cells, [group, cell]).withColumn(out, F.col("_inside") + F.col("_carry")).drop("_inside", "_carry")


def schedule(slots: DataFrame) -> DataFrame:
    """``source_no, slot, rank`` for every slot of the mix: which source fills it,
    and the how manieth of the source's slots it is, from 0.

    ``slots`` has ``source_no``, a number for each source, and ``slots``, how many
    it fills. With the slots of all sources in a row, the place of one in the mix
    is its number with the bits in reverse order. That is the van der Corput
    sequence, read from point to index; some places stay empty."""
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    first = slots.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
    total = first.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bits = max(1, int(total - 1).bit_length())
    every = first.where("slots > 0").select("source_no", F.explode(F.expr("sequence(first, first + slots - 1)")).alias("number"))
    slot = F.conv(F.reverse(F.lpad(F.bin("number"), bits, "0")), 2, 10).cast("long")
    cells = max(1, total // RUN_LENGTH)
    every = every.select("source_no", slot.alias("slot")).withColumn("_cell", F.floor(F.col("slot") * cells / 2**bits))
    return _numbered(every, "source_no", "_cell", ["slot"], F.lit(1), "rank").select("source_no", "slot", "rank")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    slots: int = SLOTS,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``):
    ``doc_id, size, source_size, target, taken, slot``, where ``taken`` counts the
    document's words in the mix, repeats included, and ``slot`` is the place in
    the mix where its first words stand (null if none do).

    A null text has no words, and null is a source like any other. Documents
    without words are taken 0 times. Repeated rows are documents of their own.
    Ties in the shuffled order are between equal (id, size) pairs. An empty
    table gives an empty result. Other columns are not read. The result is the
    same in every run."""
    sized = docs.select(F.col("doc_id").cast("long"), "source", count_words(text_of("text")).alias("size"))
    sized = materialize(sized.withColumn("row", F.monotonically_increasing_id()), "mix_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    targets = source_targets(sizes, weights, share, most).withColumn("source_no", F.row_number().over(by_name).cast("long"))
    words, n_docs = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()

    # Whole rounds take all blocks of a source, its last and shorter one too;
    # the slots beyond take its first blocks once more.
    even = words * share / slots
    length = F.greatest(F.lit(1), F.least(F.lit(even), F.col("target") / LEAST_SLOTS)).cast("long")
    targets = targets.withColumn("length", length).withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round((F.col("target") - rounds * F.col("source_size")) / F.col("length"))
    n_slots = F.least(rounds * F.col("blocks") + rest, F.floor(F.col("blocks") * F.lit(most))).cast("long")
    targets = materialize(targets.withColumn("slots", n_slots), "mix_targets")

    slot = schedule(targets.select("source_no", "slots")).join(targets.select("source_no", "blocks"), "source_no")
    slot = slot.groupBy("source_no", (F.col("rank") % F.col("blocks")).alias("block"))
    slot = materialize(slot.agg(F.count("*").alias("times"), F.min("slot").alias("slot")), "mix_slots")

    own = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source", "blocks", "slots")
    shuffled = own.withColumn("_mixed", F.xxhash64("doc_id", "size"))
    shuffled = shuffled.withColumn("_cell", F.pmod("_mixed", F.lit(max(1, n_docs // RUN_LENGTH))))
    placed = _numbered(shuffled, "source_no", "_cell", ["_mixed", "doc_id"], F.col("size"), "begin")

    # The blocks that a document's words stand in, and how many in each.
    covered = F.expr("if(size > 0, sequence(begin div length, (begin + size - 1) div length), array())")
    parts = placed.select("*", F.explode_outer(covered).alias("block")).join(slot, ["source_no", "block"], "left")
    end = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * F.col("length"))
    held = end - F.greatest("begin", F.col("block") * F.col("length"))
    found = parts.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.coalesce(F.sum(held * F.col("times")), F.lit(0)).cast("long").alias("taken"), F.min("slot").alias("slot")
    )
    return found.drop("row")


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a document whose words are taken about
    ``n`` times stands there ``n`` times, and one that is not taken is gone. Rows
    without words go, and rows that share an id are taken alike."""
    mix = mix_sources(docs).where("taken > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    mix = mix.groupBy("doc_id").agg(F.max(copies).alias("copies"))
    # As structs, so that no column name can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.join(mix, F.col("row.doc_id").eqNullSafe(mix["doc_id"]))
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
