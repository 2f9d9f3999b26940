"""Connected components of a link table, by joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.stored import store


def _nearest(links: DataFrame) -> DataFrame:
    """Each link with ``low``, the smallest node that its ``a`` links to."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").select("a", "b", F.least("a", "low").alias("low"))


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for linked nodes.

    ``links`` has columns ``a`` and ``b``.  Each round ties larger neighbours
    of every node to its smallest neighbour, then smaller ones likewise, until
    all nodes of a component hang on its root.  The rounds grow with the
    logarithm of the longest path, and no step gathers a component anywhere:
    minima are combined before each shuffle and the joins may be split.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = store(_tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before, now = None, mark(links)
    while now[0] and now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tidy(_nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = _nearest(large)
        links = store(_tidy(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(small.select("a", F.col("low").alias("b")))), "links")
        before, now = now, mark(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
