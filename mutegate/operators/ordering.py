"""The next or previous row in order within a group, without one task per group.

A window partitioned by the group alone puts a hot group (one word holding a
third of the log, say) in a single task. Here each group is cut into buckets
of the ordering column: the next value inside a bucket comes from a window
over (group, bucket), and the next value after a bucket's last row is the
first value of the group's next non-empty bucket, found in a table with one
row per (group, bucket). No task ever holds more than one bucket of a group
or the bucket list of a group. There are as many buckets as rows per bucket,
so both grow with the square root of the log.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_spec(df: DataFrame, order: str) -> tuple[int, int, int] | None:
    """``(origin, width, last)`` of the ``order`` buckets for ``df`` (None
    when it is empty; ``last`` is the bucket of the largest value), from its
    minimum, maximum and count: one small job. Any spec is correct for any
    rows (bucketing only has to be monotone); one taken from a superset of
    the rows can be shared by several scans."""
    stats = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if stats is None or stats[0] is None:
        return None
    lo, hi, n = int(stats[0]), int(stats[1]), int(stats[2])
    width = (hi - lo) // isqrt(n) + 1
    return lo, width, (hi - lo) // width


def bucket_of(col, spec: tuple[int, int, int]):
    """The bucket of column ``col`` (a name or Column) under ``spec``."""
    origin, width = spec[0], spec[1]
    c = F.col(col) if isinstance(col, str) else col
    return F.floor((c - F.lit(origin)) / F.lit(width)).cast("long")


_bucket = bucket_of


def with_next(
    df: DataFrame, group: list[str], order: str, out: str, spec: tuple[int, int, int] | None = None
) -> DataFrame:
    """Add column ``out``: the smallest ``order`` value of the same group
    that is larger than the row's own (null for the last). Equal values
    (replayed rows) share their next value. Group columns must not be null.

    Buckets follow ``spec`` (see :func:`bucket_spec`, computed here when
    not given).
    """
    spec = spec or bucket_spec(df, order)
    if spec is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    x = df.withColumn("_bucket", _bucket(order, spec))
    inside = Window.partitionBy(*group, "_bucket").orderBy(order).rangeBetween(1, Window.unboundedFollowing)
    x = x.withColumn("_next_inside", F.min(order).over(inside))
    firsts = x.groupBy(*group, "_bucket").agg(F.min(order).alias("_first"))
    by_bucket = Window.partitionBy(*group).orderBy("_bucket") if group else Window.orderBy("_bucket")
    following = firsts.select(*group, "_bucket", F.lead("_first").over(by_bucket).alias("_next_bucket"))
    return x.join(following, [*group, "_bucket"]).select(
        *df.columns, F.coalesce("_next_inside", "_next_bucket").alias(out)
    )


def with_previous(df: DataFrame, group: list[str], order: str, value: Column, out: str) -> DataFrame:
    """Add column ``out``: ``value`` of the row before in the same group by
    ``order``, which is unique in a group (null for the first row). Group
    columns must not be null.

    Only the last row of each bucket travels to the next one, so ``df`` is
    shuffled once.
    """
    spec = bucket_spec(df, order)
    x = df.withColumn("_bucket", _bucket(order, spec) if spec else F.lit(0).cast("long"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(order)
    lasts = x.groupBy(*group, "_bucket").agg(F.max_by(value, order).alias("_last"))
    by_bucket = Window.partitionBy(*group).orderBy("_bucket")
    carried = lasts.select(*group, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"))
    x = x.withColumn("_inside", F.lag(value).over(inside)).join(carried, [*group, "_bucket"])
    return x.select(*df.columns, F.coalesce("_inside", "_carry").alias(out))


def with_running(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    how: str,
    out: str,
    include_current: bool,
    spec: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Add column ``out``: the running ``max`` or ``sum`` of ``value`` over
    the rows of the same group ordered by ``order`` (a total order), up to
    the row itself or up to the row before it.

    The scan runs in two levels so no task holds more than one bucket of a
    group: a window over (group, bucket) of ``order[0]`` gives the running
    value inside a bucket, and the totals of earlier buckets (one row per
    bucket) are carried in.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    spec = spec or bucket_spec(df, order[0])
    x = df.withColumn("_bucket", _bucket(order[0], spec) if spec else F.lit(0).cast("long"))
    end = Window.currentRow if include_current else -1
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    x = x.withColumn("_inside", agg(value).over(inside))
    totals = x.groupBy(*group, "_bucket").agg(agg(value).alias("_total"))
    by_bucket = Window.partitionBy(*group).orderBy("_bucket") if group else Window.orderBy("_bucket")
    carried = totals.select(
        *group, "_bucket", agg("_total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    x = x.join(carried, [*group, "_bucket"])
    if how == "max":
        combined = F.greatest("_carry", "_inside")
    else:
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))
        combined = F.when(F.col("_carry").isNull() & F.col("_inside").isNull(), F.lit(None)).otherwise(combined)
    return x.select(*df.columns, combined.alias(out))
