"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.staged import stored


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every
    node that has an edge.

    Alternates two steps until only stars are left: link each node's larger
    neighbours to its smallest one, then each node's smaller neighbours and
    the node itself to the smallest of them.  Both keep components together
    and shrink them to stars around their smallest node; no step makes more
    edges than it was given, however large a component is."""
    pairs = edges.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high")).filter("low != high")
    while not _only_stars(pairs):
        larger = _with_smallest(_each(pairs, ("low", "high"), ("high", "low")).toDF("node", "neighbour"))
        linked = larger.filter("neighbour > node").select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour"))
        smaller = _with_smallest(linked)
        pairs = stored(_each(smaller, ("smallest", "neighbour"), ("smallest", "node")).toDF("low", "high").filter("low != high").distinct())
    centres = pairs.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("label"))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("label")).union(centres)


def _each(rows: DataFrame, *choices: tuple[str, str]) -> DataFrame:
    """Every row once for each choice of two columns."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(a).alias("first"), F.col(b).alias("second")) for a, b in choices])))


def _only_stars(pairs: DataFrame) -> bool:
    """Whether every higher node has one edge and is nobody's lower node."""
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("low").alias("node"), F.lit(1).alias("as_low"), F.lit(0).alias("as_high")),
        F.struct(F.col("high").alias("node"), F.lit(0).alias("as_low"), F.lit(1).alias("as_high")),
    )))
    uses = ends.groupBy("node").agg(F.max("as_low").alias("low"), F.sum("as_high").alias("high"))
    return uses.filter("high > 1 or (high = 1 and low = 1)").isEmpty()


def _with_smallest(directed: DataFrame) -> DataFrame:
    """``directed`` with the ``smallest`` of each node and its neighbours."""
    smallest = directed.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    # Keyed on another form of the node, so that the join can split a node with very many neighbours.
    keyed = smallest.select(F.hex("node").alias("key"), F.least("node", "smallest").alias("smallest"))
    return directed.withColumn("key", F.hex("node")).join(keyed, "key").drop("key")
