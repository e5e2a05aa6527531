"""Dictionary versions: the folded banned-word set as seq intervals.

With lifts honoured, each exact word is banned on the open intervals
between a ban record and its next flag change. Per fold, those intervals
are merged (gaps and islands, as two-level running scans), and every island boundary
is a point where the folded set changes. A version is the span between two
consecutive change points, with the folds whose island covers it.

Finding "the next point" and "the islands covering a point" are range
problems; both are solved on seq buckets instead of a global sort or a
nested loop: the next point with ``with_next``, the covering islands with an
equi-join on the bucket after exploding each island over the buckets it
spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.operators.ordering import bucket_of, bucket_spec, with_next, with_running
from mutegate.operators.words import word_flag_history

def fold_islands(word_updates: DataFrame, spec: tuple[int, int, int] | None = None) -> DataFrame:
    """Per fold, the maximal seq intervals ``(start, end)`` (open; ``end``
    null when unbounded) during which some exact word of that fold is banned.
    ``spec`` buckets the seq scans (taken from the log when not given)."""
    spec = spec or bucket_spec(word_updates, "seq")
    bans = (
        word_flag_history(word_updates, spec)
        .where(F.col("banned") & (F.col("word") != ""))
        .select(fold("word").alias("fold"), F.col("seq").alias("lo"), F.col("next_seq").alias("hi"))
    )
    # Intervals sorted by (lo, hi) within a fold; one starts a new island when
    # it begins after everything before it has ended. Both running scans are
    # two-level, so a fold holding much of the log is spread over many tasks.
    reach = bans.withColumn("reach", F.coalesce("hi", F.lit(2**63 - 1)))
    reach = with_running(reach, ["fold"], ["lo", "reach"], "reach", "max", "prev_reach", False, spec)
    starts = reach.withColumn(
        "new_island", F.when(F.col("prev_reach").isNull() | (F.col("lo") > F.col("prev_reach")), 1).otherwise(0)
    )
    islands = with_running(starts, ["fold"], ["lo", "reach"], "new_island", "sum", "island", True, spec)
    return islands.groupBy("fold", "island").agg(
        F.min("lo").alias("start"),
        F.when(F.max(F.col("hi").isNull().cast("int")) == 1, F.lit(None).cast("long")).otherwise(F.max("hi")).alias("end"),
    ).drop("island")


def dictionary_versions(word_updates: DataFrame) -> DataFrame:
    """``lo, hi, words``: the folded banned set on each interval ``(lo, hi)``
    between consecutive change points (``hi`` null for the last version).

    One bucket spec, read from the word log (one small job), serves every
    seq scan and the range join: change points are seqs of the log."""
    spec = bucket_spec(word_updates, "seq")
    if spec is None:
        return word_updates.sparkSession.createDataFrame([], "lo BIGINT, hi BIGINT, words ARRAY<STRING>")
    islands = fold_islands(word_updates, spec)
    points = (
        islands.select(F.col("start").alias("p"))
        .unionByName(islands.where(F.col("end").isNotNull()).select(F.col("end").alias("p")))
        .distinct()
    )
    versions = with_next(points, [], "p", "hi", spec).select(
        bucket_of("p", spec).alias("b"), F.col("p").alias("lo"), "hi"
    )
    spans = islands.select(
        "fold",
        "start",
        "end",
        F.explode(
            F.sequence(bucket_of("start", spec), F.coalesce(bucket_of("end", spec), F.lit(spec[2]).cast("long")))
        ).alias("b"),
    )
    cover = (F.col("start") <= F.col("lo")) & (F.col("end").isNull() | (F.col("lo") < F.col("end")))
    return (
        versions.join(spans, "b", "left")
        .groupBy("lo", "hi")
        .agg(F.sort_array(F.collect_list(F.when(cover, F.col("fold")))).alias("words"))
    )
