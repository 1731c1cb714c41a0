"""Mine hard negatives: for each anchor and each of its nearest rows of the same label, rows of other labels that score
almost as high, but not so high that they may be mislabelled.

Blocks of vectors are held by column and scanned dimension by dimension, for each anchor in the order of its largest
components. After a few dimensions, the least and most that the others can still add bounds every score. Rows that
can't be wanted any more leave the candidates, so later columns are read for few rows, and those left have exact scores.

Two scans are made: the first finds the positives, whose scores then set the windows for the negatives. Only the best few
rows of each block are merged.

Scores are inner products of whole numbers, which must fit in 64 bits. Rows without a key or label, and vectors that are
null or hold null or non-finite components, take no part. Vectors only meet others of their own dimension. Rows with
equal keys count as one, that with the largest label and vector. Equal scores go to the smaller key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.llm.vector_blocks import BLOCK, scan_blocks, whole_components
from backlog_analytics.session import checkpoint_root

STEPS = 4  # how often candidates are thinned out
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def labelled_vectors(rows: DataFrame, scale: float = 256.0, key: str = "vec_id", vector: str = "embedding",
                     label: str = "label") -> DataFrame:
    """``id``, ``label`` and ``vector`` with every component x as floor(``scale`` * x), one row an id."""
    whole, usable = whole_components(vector, scale)
    return (rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable)
                .groupBy(F.col(key).alias("id")).agg(F.max(F.struct(F.col(label).alias("label"), whole.alias("vector"))).alias("it"))
                .select("id", "it.*"))


class ColumnBlock:
    """Vectors of one dimension by column, with the range of each column."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("id")
        self.ids, self.labels, vectors = rows["id"].to_numpy(np.int64), rows["label"].to_numpy(), np.stack(rows["vector"]).astype(np.int64)
        self.largest = int(np.abs(vectors).max(initial=0))
        # Floating point is multiplied faster, and exactly while all sums stay below 2 ** 53.
        self.columns = np.ascontiguousarray(vectors.T, np.float64 if self.largest < 2 ** 53 else np.int64)
        self.low, self.high = self.columns.min(axis=1, initial=0), self.columns.max(axis=1, initial=0)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that are ``wanted`` by the bounds of their scores, with their exact scores."""
        exact = self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < 2 ** 53
        kind = np.float64 if exact else np.int64
        anchor, low, high = anchor.astype(kind), self.low.astype(kind), self.high.astype(kind)
        order = np.argsort(-np.abs(anchor), kind="stable")
        least, most = (pick(anchor * low, anchor * high)[order] for pick in (np.minimum, np.maximum))
        total, done = np.zeros(len(rows), kind), 0
        for part in np.array_split(order, STEPS):
            columns = self.columns[part] if len(rows) == len(self.ids) else self.columns[np.ix_(part, rows)]
            total += anchor[part] @ columns.astype(kind, copy=False)
            done += len(part)
            keep = wanted(total + least[done:].sum(), total + most[done:].sum())
            rows, total = rows[keep], total[keep]
        return rows, total.astype(np.int64)

    def best(self, anchor: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` rows with the highest scores, best first."""
        def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            return most >= np.partition(least, -count)[-count] if len(least) > count else np.ones(len(least), bool)

        rows, scores = self.scores(anchor, rows, wanted)
        first = np.argsort(-scores, kind="stable")[:count]  # rows are in the order of their ids
        return rows[first], scores[first]

    def best_within(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]],
                    count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window the ``count`` rows with the highest scores from its first to its last value, best first."""
        def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(least), bool)
            for low, high in windows:
                may = (most >= low) & (least <= high)
                surely = least[(least >= low) & (most <= high)]
                keep |= may & (most >= np.partition(surely, -count)[-count]) if len(surely) > count else may
            return keep

        rows, scores = self.scores(anchor, rows, wanted)
        order = np.argsort(-scores, kind="stable")
        rows, scores, found = rows[order], scores[order], []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))[:count]
            found.append((rows[inside], scores[inside]))
        return found


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, block: int = BLOCK) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` is as from :func:`labelled_vectors`. Each row ``is_anchor`` has as positives its ``positives`` best rows
    of the same label. Negatives are the ``negatives`` best rows of other labels that score from ``least_percent`` to
    ``most_percent`` of the positive's score.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.withColumn("size", F.size("vector")).checkpoint()

    def nearest(rows: ColumnBlock, anchors: pd.DataFrame) -> Iterator[tuple]:
        for anchor in anchors.itertuples():
            same = np.flatnonzero((rows.labels == anchor.label) & (rows.ids != anchor.id))
            for row, score in zip(*rows.best(anchor.vector, same, positives)):
                yield anchor.id, None, None, rows.ids[row], score

    def almost_as_near(rows: ColumnBlock, anchors: pd.DataFrame) -> Iterator[tuple]:
        for anchor in anchors.itertuples():
            scores = [int(p["score"]) for p in anchor.positives]
            windows = [(-(-least_percent * s // 100), most_percent * s // 100) for s in scores]
            found = rows.best_within(anchor.vector, np.flatnonzero(rows.labels != anchor.label), windows, negatives)
            for positive, best in zip(anchor.positives, found):
                for row, score in zip(*best):
                    yield anchor.id, positive["id"], positive["score"], rows.ids[row], score

    def ranked(found: DataFrame, count: int, *by: str) -> DataFrame:
        best = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    anchors = vectors.where(is_anchor)
    near = (ranked(scan_blocks(vectors, anchors, ColumnBlock, nearest, _FOUND, block), positives, "anchor_id")
            .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = scan_blocks(vectors, anchors.join(near, "id").checkpoint(), ColumnBlock, almost_as_near, _FOUND, block)
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
