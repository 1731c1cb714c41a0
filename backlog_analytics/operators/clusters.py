"""Specialties grouped by the waiting-time band mix of their current list (k-means).

Each specialty's vector is its share of latest-snapshot patients in each of
the seven known bands. Lloyd's iterations run as Spark aggregations over the
vectors: the k centres travel inside the query as literal expressions (no join
of rows with centres), and each iteration returns only k centre rows plus a
count of changed assignments. The vectors are checkpointed once so iterations
do not rescan the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_analytics.functions import KNOWN_BANDS
from backlog_analytics.operators.snapshots import latest_snapshot
from backlog_analytics.session import checkpoint_root

DIMS = [f"b{i}" for i in range(1, len(KNOWN_BANDS) + 1)]


def band_mix_vectors(f: DataFrame) -> DataFrame:
    """Per specialty with a positive known-band total now: its known-band total and seven shares."""
    sums = [F.sum(F.when(F.col("time_bands") == band, F.col("total")).otherwise(F.lit(0))).alias(f"_s{i}")
            for i, band in enumerate(KNOWN_BANDS, start=1)]
    grouped = latest_snapshot(f).groupBy("specialty_name").agg(*sums)
    known = reduce(lambda a, b: a + b, [F.col(f"_s{i}") for i in range(1, len(KNOWN_BANDS) + 1)])
    return (grouped.withColumn("known_total", known).where(F.col("known_total") > 0)
            .select("specialty_name", "known_total",
                    *[(F.col(f"_s{i}") / F.col("known_total")).alias(d) for i, d in enumerate(DIMS, start=1)]))


def _sq_dist(centre: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(d) - F.lit(c)) ** 2 for d, c in zip(DIMS, centre)])


def _assign(centres: list[list[float]]) -> Column:
    """Nearest centre, 1-based; exact ties go to the lower cluster."""
    dists = [_sq_dist(c) for c in centres]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return F.coalesce(*[F.when(dist == nearest, F.lit(j)) for j, dist in enumerate(dists, start=1)])


def kmeans_band_mix(f: DataFrame, k: int = 4, max_iter: int = 100) -> DataFrame:
    """Cluster specialties by band mix: ``specialty_name, cluster, distance`` to the final centre.

    Start centres are the vectors of the k specialties with the largest
    known-band totals (ties by name); clusters are numbered in that order.
    Iterate assign-then-update until no assignment changes (at most
    ``max_iter`` times); an empty cluster keeps its centre.
    """
    spark = f.sparkSession
    checkpoint_root(spark)
    vectors = band_mix_vectors(f).checkpoint()
    seeds = vectors.orderBy(F.col("known_total").desc(), F.col("specialty_name").asc()).limit(k).collect()
    centres = [[float(r[d]) for d in DIMS] for r in seeds]
    if not centres:
        return vectors.select("specialty_name", F.lit(None).cast("int").alias("cluster"),
                              F.lit(None).cast("double").alias("distance"))
    previous = None
    for _ in range(max_iter):
        cluster = _assign(centres)
        changed = (cluster != _assign(previous)) if previous is not None else F.lit(True)
        rows = (vectors.select(cluster.alias("c"), changed.alias("changed"), *DIMS).groupBy("c")
                .agg(F.count_if("changed").alias("changed"), *[F.avg(d).alias(d) for d in DIMS]).collect())
        if previous is not None and sum(r["changed"] for r in rows) == 0:
            break
        updated = [list(c) for c in centres]
        for r in rows:
            updated[r["c"] - 1] = [float(r[d]) for d in DIMS]
        previous, centres = centres, updated
    cluster = _assign(centres)
    chosen = F.coalesce(*[F.when(cluster == j, F.sqrt(_sq_dist(c))) for j, c in enumerate(centres, start=1)])
    return vectors.select("specialty_name", cluster.cast("int").alias("cluster"), chosen.alias("distance"))
