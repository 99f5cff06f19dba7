"""Connected components of an edge table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` of every node of ``a, b`` edges; one label for each component.

    Every node points to its smallest neighbour, pointers are followed once, and edges between
    nodes that now coincide vanish. At least half of the nodes that still have edges vanish in a
    round, so the rounds grow with the logarithm of the longest component. No task ever holds the
    neighbours of a node: only minima are taken.
    """
    tables = Scratch(edges.sparkSession)
    left = tables.save(edges.where("a <> b").select("a", "b"))
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("label", F.col("node"))
    while left.take(1):
        both = left.union(left.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("p"))
        above = parent.select(F.col("n").alias("p"), F.col("p").alias("pp"))
        parent = tables.save(parent.join(above, "p").select("n", F.col("pp").alias("p")))
        labels = labels.join(parent, labels.label == parent.n, "left").select("node", F.coalesce("p", "label").alias("label"))
        to_a, to_b = parent.toDF("a", "pa"), parent.toDF("b", "pb")
        left = tables.save(left.join(to_a, "a").join(to_b, "b").where("pa <> pb")
                           .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
    return tables.finish(labels)
