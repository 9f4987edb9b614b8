"""Connected components of a link table, by repeated joins instead of a collected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import ensure_checkpoint_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Re-link each node's neighbours to the smallest node among them and itself.

    With ``larger`` each node hands over only its larger neighbours, else only itself and its
    smaller ones; alternating the two turns every component into one star.
    """
    if larger:
        seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = seen.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node with a link; the component is its smallest node.

    ``links`` has integer columns ``a`` and ``b`` in any direction; self-links and repeats are
    harmless. Each round is checkpointed, so lost executors never force earlier rounds to rerun.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        stars = _stars(_stars(stars, larger=True), larger=False).checkpoint()
        size, total = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, total) == mark or not size:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = (size, total)
