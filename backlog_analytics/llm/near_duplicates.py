"""Group near-duplicate texts by the Jaccard similarity of their word runs, with a chosen-path similarity join.

Each text becomes the set of its five-word runs, and texts with equal sets count as copies of one. A set is sketched by
the smallest values of many hash functions. In each run a node of the search draws a few of those functions at random
and splits its texts by their values, so similar texts tend to go the same way. Nodes that are still large are split
again, more often in a larger corpus, where more texts share a common passage. Runs repeat until two texts at the threshold
meet with the wanted chance (``recall``), however often nodes are split.

In a final node every text is compared by sketch bits with the one nearest to the node's centre, and those unlike it with
the whole node. Texts linked in this way may be alike and form a group. Within each group the full sets of all texts are
compared, in blocks that give one count and one link a text instead of one row a pair. So every similar text counts,
whichever nodes it was in, and a dense group makes few rows.

Texts of one to four words are a single run. Texts without words, null or empty, are linked to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_analytics.llm.components import connected_components
from backlog_analytics.llm.words import Words, mix, slices
from backlog_analytics.session import checkpoint_root, run_folder

RUN_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
FUNCTIONS = 256
SMALL_NODE = 50
LEAST_SPLITS = 3
UNLIKE_TEXTS = 1_000  # that may be left together in a node for a common passage that they share
COMPARED = 8  # texts of a node that all others are compared with to find its centre
BLOCK = 200  # texts of a group that are compared with as many others in one task
MOST_CELLS = 1 << 22  # of a matrix of texts and runs held at once
MARGIN = 0.13  # over three standard errors of a similarity estimated from FUNCTIONS bits
BITS = [f"bits{i}" for i in range(FUNCTIONS // 64)]
_FACTORS, _SHIFTS = np.random.default_rng(5).integers(0, 1 << 32, (2, FUNCTIONS), np.uint32) | np.uint32(1)


def word_runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed runs of ``RUN_WORDS`` words of each text, sorted."""
    words = Words(texts)
    runs = words.hashes.copy()
    with np.errstate(over="ignore"):
        for ahead in range(1, RUN_WORDS):
            runs[:-ahead or None] += words.hashes[ahead:] * np.uint64(0x9E3779B97F4A7C15 ** (ahead + 1) % (1 << 64))
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            if b - a >= RUN_WORDS:
                yield np.unique(mix(runs[a:b - RUN_WORDS + 1]))
            else:
                powers = [pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(b - a)]
                yield mix((words.hashes[a:b] * np.array(powers, np.uint64)).sum(keepdims=True)) if b > a else runs[:0]


def set_name(runs: np.ndarray) -> int:
    """One number for a set: equal for equal sets."""
    return int(mix(mix(runs).sum(keepdims=True) + np.uint64(len(runs))).view(np.int64)[0])


def smallest_values(runs: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    best = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(runs), 2048):
        part = runs[at:at + 2048].astype(np.uint32)[:, None]
        np.minimum(best, ((part ^ _SHIFTS) * _FACTORS).min(axis=0), out=best)
    return best


def splits_needed(texts: int) -> int:
    """How often to split nodes in a corpus of so many distinct texts.

    Texts with a tenth of their runs in common go the same way one time in ten, so each split leaves a tenth of them together.
    """
    return max(LEAST_SPLITS, math.ceil(math.log10(max(1, texts) / UNLIKE_TEXTS)))


def runs_needed(splits: int, recall: float) -> int:
    """Runs after which two sets at the threshold have met in a node ``splits`` deep with chance ``recall``."""
    chance = 1.0
    for _ in range(splits):  # on average one drawn function has the same value for both
        chance = 1 - math.exp(-chance)
    return math.ceil(math.log(1 - recall) / math.log(1 - chance))


def _draws(nodes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The functions that each node splits by: positions in ``nodes``, functions, and a name for each draw."""
    draws = mix(nodes[:, None] + np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    rows, chosen = np.nonzero(draws < np.uint64(int(2 ** 64 / (threshold * FUNCTIONS))))
    return rows, chosen, draws[rows, chosen]


def _estimate(left: str, right: str) -> Column:
    """Similarity from the sketch bits of two structs or row prefixes."""
    differing = sum((F.bit_count(F.col(f"{left}{b}").bitwiseXOR(F.col(f"{right}{b}"))) for b in BITS), F.lit(0))
    return 1 - 2 * differing / FUNCTIONS


def _split(sketches: DataFrame, runs: int, threshold: float) -> DataFrame:
    """``node`` and set of every child node; rows without a ``node`` start all ``runs``."""
    roots = mix(np.arange(1, runs + 1, dtype=np.uint64))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                values = np.frombuffer(b"".join(batch.column("least").to_pylist()), np.uint32).reshape(-1, FUNCTIONS)
                if "node" in batch.schema.names:
                    rows, chosen, draws = _draws(batch.column("node").to_numpy().view(np.uint64), threshold)
                else:  # every set is in every root
                    _, chosen, draws = _draws(roots, threshold)
                    rows = np.repeat(np.arange(len(values)), len(chosen))
                    chosen, draws = np.tile(chosen, len(values)), np.tile(draws, len(values))
                names = mix(draws ^ values[rows, chosen])
                yield pa.record_batch([pa.array(names.view(np.int64)),
                                       *(batch.column(c).take(pa.array(rows)) for c in ("set", *BITS))],
                                      names=["node", "set", *BITS])

    return sketches.mapInArrow(split, "node bigint, set bigint, " + ", ".join(f"{b} bigint" for b in BITS))


def _compare(cell: pa.Table, threshold: float) -> pa.Table:
    """For each text of a pair of blocks the number of similar ones, and one text for all that are connected there.

    Texts of the same block are compared only where the block is paired with itself.
    """
    runs = [np.frombuffer(r, np.uint64) for r in cell["runs"].to_pylist()]
    sizes = np.array([len(r) for r in runs])
    together = np.concatenate(runs)
    order = np.argsort(together, kind="stable")
    texts, together = np.repeat(np.arange(len(runs)), sizes)[order], together[order]
    starts = np.flatnonzero(np.concatenate([[True], together[1:] != together[:-1]]))
    common = np.diff(np.append(starts, len(together)))
    texts, common = texts[np.repeat(common > 1, common)], common[common > 1]
    ends, shared = np.append(0, np.cumsum(common)), np.zeros((len(runs), len(runs)))
    width = max(1, MOST_CELLS // len(runs))
    for at in range(0, len(common), width):
        some = common[at:at + width]
        holds = np.zeros((len(runs), len(some)), np.float32)
        holds[texts[ends[at]:ends[at + len(some)]], np.repeat(np.arange(len(some)), some)] = 1
        shared += holds @ holds.T
    similar = shared / (sizes[:, None] + sizes - shared) >= threshold
    np.fill_diagonal(similar, False)
    if cell["low"][0] != cell["high"][0]:
        block = cell["block"].to_numpy()
        similar &= block[:, None] != block
    near = np.arange(len(runs))
    while True:
        least = np.minimum(near, np.where(similar, near, len(near)).min(axis=1))
        if (least == near).all():
            break
        near = least[least]
    links = similar.sum(axis=1)
    found = np.flatnonzero(links)
    sets = cell["set"].to_numpy()
    return pa.table({"set": sets[found], "near": sets[near[found]], "links": links[found]})


def _similar(groups: DataFrame, documents: DataFrame, sets: DataFrame, threshold: float, key: str, text: str) -> DataFrame:
    """``set``, ``near`` and ``links`` of the texts in ``groups`` (``id``, ``component``); the links of a set add up."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(sizes, "component")
                     .select("component", F.col("id").alias("set"), "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")))
    needed = sets.join(members.select("set"), "set").select(F.col("id").alias("_needed")).distinct()

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            runs = [r for r in word_runs(batch.column(text)) if len(r)]
            yield pa.record_batch([pa.array([set_name(r) for r in runs], pa.int64()),
                                   pa.array([r.tobytes() for r in runs], pa.binary())], names=["set", "runs"])

    runs = (documents.select(key, text).join(needed, F.col(key).eqNullSafe(F.col("_needed")), "left_semi")
                     .mapInArrow(full, "set bigint, runs binary").dropDuplicates(["set"]))
    return (members.join(runs, "set").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           "block", "set", "runs")
                   .groupBy("component", "low", "high")
                   .applyInArrow(lambda cell: _compare(cell, threshold), "set bigint, near bigint, links bigint").checkpoint())


def near_duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                           key: str = "doc_id", text: str = "text", splits: int | None = None) -> DataFrame:
    """One row per document: ``key``, class_id (the smallest key of its class) and n_links.

    ``n_links`` counts a document's copies and all different texts of its class that are similar to its own.
    ``splits`` is by :func:`splits_needed` if not given.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    kind = documents.schema[key].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            names, least = [], []
            for runs in word_runs(batch.column(text)):
                names.append(set_name(runs) if len(runs) else None)
                least.append(smallest_values(runs))
            bits = np.packbits(np.stack(least) & np.uint32(1 << 9), axis=1, bitorder="little").view(np.int64)
            yield pa.record_batch([batch.column(key), pa.array(names, pa.int64()), pa.array([x.tobytes() for x in least], pa.binary()),
                                   *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(len(BITS)))],
                                  names=["id", "set", "least", *BITS])

    folder = run_folder(spark, "word-run-sketches")
    documents.select(key, text).mapInArrow(sketch, f"id {kind}, set bigint, least binary, "
                                           + ", ".join(f"{b} bigint" for b in BITS)).write.parquet(folder)
    named = spark.read.parquet(folder)
    sets = named.where("set is not null").groupBy("set").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    sketches = named.where("set is not null").dropDuplicates(["set"]).select("set", "least", *BITS)

    small_nodes = run_folder(spark, "small-nodes")
    splits = splits or splits_needed(sets.count())
    waiting = _split(sketches, runs_needed(splits, recall), threshold)
    for depth in range(1, splits + 1):
        waiting = waiting.checkpoint()
        sizes = waiting.groupBy("node").count().where("count > 1")
        done = sizes.where(F.lit(depth == splits) | (F.col("count") <= SMALL_NODE)).select("node")
        waiting.join(done, "node").write.mode("append").parquet(small_nodes)
        large = waiting.join(sizes.where(F.col("count") > SMALL_NODE).select("node"), "node").select("node", "set")
        waiting = _split(large.join(sketches, "set"), 0, threshold)

    final = spark.read.parquet(small_nodes)
    some = (final.groupBy("node", F.pmod("set", F.lit(COMPARED)).alias("one_of")).agg(F.min(F.struct("set", *BITS)).alias("one"))
                 .groupBy("node").agg(F.collect_list("one").alias("some")))
    differing = F.aggregate("some", F.lit(0), lambda total, one: total + sum(
        (F.bit_count(F.col(b).bitwiseXOR(one[b])) for b in BITS), F.lit(0)))
    centre = (final.join(some, "node").select("node", F.struct((-differing).alias("near"), "set", *BITS).alias("it"))
                   .groupBy("node").agg(F.max("it").alias("centre")))
    pair = [F.least("set", "centre.set").alias("a"), F.greatest("set", "centre.set").alias("b")]
    to_centre = (final.join(centre, "node").where("set != centre.set")
                      .select("node", "set", *BITS, *pair, _estimate("", "centre.").alias("estimate")).checkpoint())
    maybe = F.col("estimate") >= threshold - MARGIN
    apart = to_centre.where(~maybe)
    others = (apart.select("node", F.col("set").alias("a"), *(F.col(b).alias(f"a_{b}") for b in BITS))
                   .join(to_centre.select("node", F.col("set").alias("b"), *BITS), "node").where("a != b")
                   .select("a", "b", _estimate("a_", "").alias("estimate")))
    groups = connected_components(to_centre.where(maybe).select("a", "b").unionByName(others.where(maybe).select("a", "b")))
    similar = _similar(groups, documents, sets, threshold, key, text)

    counts = similar.groupBy("set").agg(F.sum("links").alias("links"))
    links = similar.select(F.col("set").alias("a"), F.col("near").alias("b"))
    classes = (sets.join(connected_components(links).withColumnRenamed("id", "set"), "set", "left")
                   .withColumn("component", F.coalesce("component", "set")))
    smallest = classes.groupBy("component").agg(F.min("id").alias("class_id"))
    found = (classes.join(smallest, "component").join(counts, "set", "left")
                    .select("set", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (named.select("id", "set").join(found, "set", "left")
                 .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
                         F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))
