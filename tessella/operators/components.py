"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) is connected to: ``node, root``.

    In each round a node takes the smallest root among its neighbours' and then
    the root of that root, so the rounds grow with the logarithm of the longest
    path. Nodes without links are not listed.

    Both sides of each join grow with the network, so they are merged and never sent whole through the driver.
    """
    both = settle(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    roots = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
    while True:
        near = both.join(roots.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(near.hint("merge"), F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        jumps = roots.select(F.col("node").alias("through"), F.col("root").alias("beyond"))
        moved = settle(nearer.join(jumps.hint("merge"), F.col("root") == F.col("through"))
                       .select("node", F.least("root", "beyond").alias("root"), "old"))
        roots = moved.select("node", "root")
        if moved.filter("root < old").isEmpty():
            return roots
