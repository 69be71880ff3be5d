"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored


def _pull(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from every ``a`` and its neighbours ``b`` to the smallest of them.

    The smallest neighbour is an aggregate, joined back on a second column too so that
    adaptive execution can split a node with very many links.
    """
    smallest = links.groupBy("a").agg(F.min(F.least("a", "b")).alias("root"), F.max("a").alias("same"))
    return links.withColumn("same", F.col("a")).join(smallest, ["a", "same"]).select("a", "b", "root")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b`` of any orderable type. Each round hangs every
    neighbourhood under its smallest node, first seen from larger neighbours, then from
    smaller ones; when a round changes nothing, each component is a star around its
    smallest node. The number of rounds grows with the logarithm of a component's size.
    """
    current, before = stored(links.filter("a != b").select("a", "b").distinct(), "links"), None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _pull(both).filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = larger.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        pulled = _pull(down)
        hung = pulled.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            pulled.select("a", F.col("root").alias("b"))
        )
        current = stored(hung.filter("a != b").distinct(), "links")
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
