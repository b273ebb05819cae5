"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.session import materialize, run_dir


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Links run from larger to smaller here."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    below = links.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return below.unionAll(smallest.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links(a long, b long)`; the component is its smallest node.

    The graph is rewritten in alternating steps until it consists of stars
    around the smallest nodes, which takes a number of steps that grows with
    the logarithm of the graph's size. Each step is a written table, so no
    lineage builds up. Loops and links with a null end are ignored; an empty
    table gives an empty result.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    larger_first = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before, step = materialize(larger_first.distinct(), f"{folder}/0"), None, 0
    while True:
        after = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if after == before or after[0] == 0:
            return spark.createDataFrame([], "node long, component long") if after[0] == 0 else \
                current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                    current.select("b", "b").distinct())
        before, step = after, step + 1
        current = materialize(_to_smallest_below(_to_smallest_neighbour(current)), f"{folder}/{step}")
