"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours onto its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours onto the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _mark(links: DataFrame) -> tuple:
    """A fingerprint of the set of links, to see when it stops changing."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is its component's smallest node.

    ``links`` has two columns a and b of one type, numbers or text, in any order; repeated links and self-links are
    harmless, nulls are left out, no links give no rows. Large-star and small-star steps
    alternate until the links no longer change, which takes a number of passes that grows
    with the logarithm of the longest chain; only grouped minima are taken, so a node with
    very many links needs no task that holds them. Each pass is written under the shared
    storage root.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = materialize(links, "components")
    seen = _mark(links)
    while True:
        links = materialize(_small_star(_large_star(links)), "components")
        now = _mark(links)
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
