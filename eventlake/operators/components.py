"""Connected components of a table of links, with ids of any type that can be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node of ``links`` (``a``, ``b``).

    Each round sends every node's smallest neighbour to its other neighbours and then shortens the chains that this
    makes, so a component of n nodes in a row takes about log n rounds. Rounds are checkpointed: a lost
    executor never makes earlier ones run again. Links may repeat and point either way.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours of a node are handed to the smallest node near it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        handed = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Of a node's smaller neighbours, the smallest takes the others and the node itself.
        smallest = handed.groupBy("a").agg(F.min("b").alias("least"))
        others = handed.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = others.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            tops = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
        before = state
