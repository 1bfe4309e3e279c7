"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

#: A step's tasks get about so many edges each, so that small graphs don't leave thousands of tiny files.
EDGES_PER_TASK = 100_000


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge to another in `edges` (a, b); a component is named by its least node.

    Alternates large-star and small-star steps: every node hands its neighbours on to the least node it knows.  That takes
    about as many steps as the logarithm of the longest path.  A node's neighbours are never gathered, only their minimum.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct().checkpoint()
    parts, before = 1 + links.count() // EDGES_PER_TASK, None
    links = links.coalesce(parts)
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least")).coalesce(parts)
        large = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).coalesce(parts)
        least = large.groupBy("node").agg(F.min("component").alias("least")).coalesce(parts)
        small = large.join(least, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = small.unionByName(least.withColumnRenamed("least", "component")).distinct().coalesce(parts).checkpoint()
