"""Connected components of links between ids, by DataFrame joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.session import checkpoint_root


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links`` (``a``, ``b``; both never null).

    Each round links every id's neighbours to its smallest neighbour, first those above the id and then those up to
    it, until only stars remain. The number of rounds grows with the logarithm of the largest component, and no round
    gathers a neighbourhood in one row.
    """
    checkpoint_root(links.sparkSession)

    def towards_smallest(pairs: DataFrame, above: bool) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = pairs.join(smallest, "a")
        kept = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b")) if above else (
            joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
                smallest.select("a", F.col("root").alias("b"))))
        return kept.where("a != b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    for _ in range(most_rounds):
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        large = towards_smallest(both, above=True)
        edges = towards_smallest(large, above=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return edges.select(F.explode(F.array("a", "b")).alias("id"), F.col("b").alias("component")).distinct()
