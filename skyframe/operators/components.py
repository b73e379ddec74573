"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.session import cut_lineage


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Each ``low`` end and its neighbours tied to the smallest of them, per ``high``."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest.hint("merge"), "high")
    return moved.select(F.explode(F.array(F.struct(F.col("low").alias("v")), F.struct(F.col("high").alias("v")))).alias("x"), "least").select(
        F.col("x.v").alias("high"), F.col("least").alias("low")
    )


def _from_neighbours(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each vertex tied to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    return both.join(smallest.hint("merge"), "high").filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.filter("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every vertex of ``edges``.

    ``edges`` has two columns of ids; loops, repeats and nulls are ignored.
    Rounds of two steps tie vertices to ever smaller neighbours until each
    component is a star around its smallest id.  A vertex's neighbours are
    never gathered in one row, and no table of vertices is broadcast: over many
    rounds that would pass through the driver again and again.
    """
    a, b = edges.columns
    current = cut_lineage(_tidy(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))))
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        current = cut_lineage(_tidy(_to_minimum(_tidy(_from_neighbours(current)))))
    centres = current.select(F.col("low").alias("id")).distinct().withColumn("component", F.col("id"))
    return current.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(centres)
