"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.join(_least_neighbour(both), "a").where("b > a")
    return around.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    around = links.join(_least_neighbour(links), "a")
    return around.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    `links` has two columns of one orderable type, in any direction, repeats and
    self-links included; a null end links nothing.  Alternates large and small
    stars until every node hangs on its component's smallest node.  Each pass is
    written out, so a lost executor repeats one pass at most.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.where(F.col("a") > F.col("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = materialize(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
