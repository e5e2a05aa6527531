"""Counts of points that come before in one order and after in the other.

For a query ``(x, y)`` these are the points with a smaller ``x`` and a larger
``y``, such as messages that arrived before a rule but were sent after it. A join
would compare every query with every point. Here both orders are cut into
ranges, and the points of a query fall into three parts:

- those in its own range of ``x``, counted exactly within that range;
- those in earlier ranges of ``x`` and its own range of ``y``, counted within that
  range, where the points of one ``x`` range and one ``y`` are first added up;
- those in earlier ranges of ``x`` and later ranges of ``y``. Only the number of
  points in each pair of ranges matters, which is the same task with far fewer
  points.

No task holds more than a range of a group, and no point is compared with a query
one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutegate.session import materialize

RANGE = 200_000  # points that a task counts at once, on average


def count_smaller_larger(px, py, weight, qx, qy) -> np.ndarray:
    """For each query the weight of all points with ``px < qx`` and ``py > qy``.

    The points stand in ``x`` order, so a query is a prefix of them. Going through
    the bits of the rank in ``y`` from the top, the prefix is narrowed to the points
    that agree with the query so far, and those that turn out larger are added."""
    order = np.argsort(px, kind="stable")
    begin, end = np.zeros(len(qx), np.int64), np.searchsorted(px[order], qx)
    values = np.unique(py)
    rank, weight = np.searchsorted(values, py)[order], weight[order]
    bound = np.searchsorted(values, qy, side="right")  # the rank of the first larger value
    found = np.zeros(len(qx), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        high = (rank >> bit) & 1
        highs = np.append(0, np.cumsum(high))
        weights = np.append(0, np.cumsum(weight * high))
        up = (bound >> bit) & 1
        found += np.where(up, 0, weights[end] - weights[begin])
        lows = len(rank) - highs[-1]
        begin, end = (np.where(up, lows + highs[i], i - highs[i]) for i in (begin, end))
        order = np.argsort(high, kind="stable")
        rank, weight = rank[order], weight[order]
    weights = np.append(0, np.cumsum(weight))
    return found + weights[end] - weights[begin]


def _count(queries: pa.Table, points: pa.Table) -> pa.Table:
    px, py, n = (points.column(c).to_numpy() for c in ("x", "y", "n"))
    qx, qy = (queries.column(c).to_numpy() for c in ("x", "y"))
    return pa.table({"id": queries.column("id"), "overtaken": count_smaller_larger(px, py, n, qx, qy)})


def _within(queries: DataFrame, points: DataFrame, by: list[str]) -> DataFrame:
    """``id, overtaken`` from the points of the same group."""
    left = queries.select(*by, "id", "x", "y").groupBy(*by)
    return left.cogroup(points.select(*by, "x", "y", "n").groupBy(*by)).applyInArrow(_count, "id long, overtaken long")


def count_overtaken(queries: DataFrame, points: DataFrame, size: int = RANGE) -> DataFrame:
    """``id, overtaken`` for every row of ``queries`` (``id, g, x, y``): the sum of
    ``n`` over the ``points`` (``g, x, y, n``) of the same group ``g`` with a smaller
    ``x`` and a larger ``y``. All columns but ``g`` are longs, and none is null; ids
    are unique. Groups without points give 0."""
    points = materialize(points.groupBy("g", "x", "y").agg(F.sum("n").alias("n")), "points")
    largest = points.groupBy("g").count().agg(F.max("count")).first()[0] or 0
    if largest <= size:
        return _within(queries, points, ["g"])
    ends = points.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in "xy" for f in (F.min, F.max)]).first()
    ranges = -(-largest // size) + 1

    def in_ranges(rows: DataFrame) -> DataFrame:
        for c in "xy":
            low = ends[f"min_{c}"]
            width = (ends[f"max_{c}"] - low) // ranges + 1
            rows = rows.withColumn(f"{c}_range", F.floor((F.col(c) - low) / width).cast("long"))
        return rows

    queries, points = materialize(in_ranges(queries), "queries"), in_ranges(points)
    own = _within(queries, points, ["g", "x_range"])
    beside = points.groupBy("g", "y_range", F.col("x_range").alias("x"), "y").agg(F.sum("n").alias("n"))
    beside = _within(queries.withColumn("x", F.col("x_range")), beside, ["g", "y_range"])
    cells = points.select("g", F.col("x_range").alias("x"), F.col("y_range").alias("y"), "n")
    corners = queries.select("g", F.col("x_range").alias("x"), F.col("y_range").alias("y")).distinct()
    corners = materialize(corners.withColumn("id", F.monotonically_increasing_id()), "corners")
    beyond = count_overtaken(corners, cells, max(size, ranges)).join(corners, "id").drop("id")
    beyond = queries.select("id", "g", F.col("x_range").alias("x"), F.col("y_range").alias("y")).join(beyond, ["g", "x", "y"])
    parts = own.union(beside).union(beyond.select("id", "overtaken"))
    return parts.groupBy("id").agg(F.sum("overtaken").alias("overtaken"))
