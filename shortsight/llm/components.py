"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortsight.llm.common import store


def _pointed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a <> b").distinct()


def components(links: DataFrame, job: str) -> DataFrame:
    """Columns ``node`` and ``component`` for every end of ``links`` (a, b: bigint, not NULL).

    The component is the smallest node that can be reached. Each round hangs the larger
    neighbours of a node, then its smaller ones, on the smallest of them. That keeps the
    number of links at most where it was and ends when every component is one star. A round
    is written to shared storage; only its link count and checksum reach the driver.
    """
    links = store(_pointed(links), job)
    before = None
    while True:
        mark = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before or not mark[0]:
            break
        before = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        links = store(_pointed(small.unionByName(least.withColumnRenamed("least", "b"))), job)
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return ends.unionByName(roots)
