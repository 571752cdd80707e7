"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.tables import shuffled_join, stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point every neighbour of a node (larger ones, or else smaller ones and itself) at its smallest."""
    if both_ways:
        links = links.union(links.select("b", "a").toDF("a", "b"))
    else:
        links = links.select("b", "a").toDF("a", "b")  # from the larger node to its smaller neighbours
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).withColumnRenamed("a", "of")
    moved = shuffled_join(links, least, links["a"] == least["of"])
    if both_ways:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("m").alias("a"), "b")
    else:
        moved = moved.select(F.col("m").alias("a"), "b").union(least.select("m", "of").toDF("a", "b"))
    return moved.filter("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach, as ``node`` and ``root``.

    ``links`` has two columns of one integer type. Each round is written to the shared folder, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = links.toDF("a", "b")
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "components")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                links.select("a", "a").distinct())
        state = now
        links = stored(_to_smallest(_to_smallest(links, True), False), "components")
