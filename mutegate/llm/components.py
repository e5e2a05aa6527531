"""Connected components of a table of links, by contraction.

In each round every node moves to its smallest neighbour and the links are
redrawn between the nodes that are left, which at least halves them. Rounds
are written as tables, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutegate.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, longs):
    the component is its smallest node. Repeated links, links to oneself and
    both directions are fine; rows with a null are left out."""
    links = links.where("a is not null and b is not null")
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = materialize(both, "links")
    found = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    both = both.where("a <> b")
    while not both.isEmpty():
        moved = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        moved = materialize(moved, "moves")
        found = found.join(moved, found["component"] == moved["a"], "left")
        found = materialize(found.select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = moved.withColumnsRenamed({"a": "b", "to": "to_b"})
        both = both.join(moved, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
        both = materialize(both.where("a <> b").distinct(), "links")
    return found
