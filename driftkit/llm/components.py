"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Each round points all larger neighbours of a node at its smallest one, then
    all smaller neighbours too, until nothing moves.  A node with very many
    links costs no task more than others: minima are combined before the
    shuffle, and joins on hot nodes can be split.  Tasks are as many as the
    links left need, so that small graphs don't leave thousands of tiny files.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        tasks = state[0] // LINKS_PER_TASK + 1
        edges = edges.coalesce(tasks)
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        pulled = near.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pulled = pulled.coalesce(tasks).distinct().coalesce(tasks)
        lowest = pulled.groupBy("u").agg(F.min("v").alias("m"))
        rest = pulled.join(lowest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = rest.unionByName(lowest.withColumnRenamed("m", "v")).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
