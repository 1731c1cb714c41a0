"""Grade how toxic texts are with a cumulative-link ordinal regression.

One weight for each word or word stem is shared by all grades, and ordered thresholds cut their sum into grades: the
chance of a grade above k is the logistic of the sum less threshold k. The result is the expected grade.

Few words tell toxic texts from others. So the model keeps only words that occur clearly more often in graded texts,
which also keeps long clean texts from adding up noise. Null and empty texts have no words and get the lowest severity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.llm.words import Words, slices

TRAINING_TEXTS = 8_000
LEAST_TEXTS = 4


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, input) pairs, as two arrays in row order; inputs are words and their first five bytes."""
    words = Words(texts, with_stems=True)
    inputs = np.concatenate([words.hashes | np.uint64(1), words.stems & ~np.uint64(1)])
    rows = np.concatenate([words.rows, words.rows])
    order = np.lexsort((inputs, rows))
    rows, inputs = rows[order], inputs[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (inputs[1:] != inputs[:-1])
    return rows[first], inputs[first]


class OrdinalModel:
    """Sorted ``inputs`` with their ``weights``, and rising ``thresholds`` between the grades."""

    def __init__(self, inputs: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.inputs, self.weights, self.thresholds = inputs, weights, thresholds

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, for each row."""
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -30, 30)))

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Summed weights of each text's distinct known inputs."""
        if not len(self.inputs):
            return np.zeros(len(texts))
        words = Words(texts, with_stems=True)
        rows, inputs = [], []
        for values in (words.hashes | np.uint64(1), words.stems & ~np.uint64(1)):
            at = np.minimum(np.searchsorted(self.inputs, values), len(self.inputs) - 1)
            known = self.inputs[at] == values
            rows.append(words.rows[known])
            inputs.append(at[known])
        pairs = np.unique(np.concatenate(rows) * len(self.inputs) + np.concatenate(inputs))
        return np.bincount(pairs // len(self.inputs), self.weights[pairs % len(self.inputs)], len(texts))

    @classmethod
    def fit(cls, rows: np.ndarray, inputs: np.ndarray, grades: np.ndarray, spread: int = 3, steps: int = 300,
            rate: float = 0.1, decay: float = 1e-3) -> OrdinalModel:
        """Adam on the log loss of every threshold, with the weights shared and the thresholds kept in order.

        If the grades are only 0 and 1, those of 1 are spread over ``spread`` grades by their number of telling words.
        """
        levels = max(1, int(grades.max(initial=0)))
        toxic = grades > 0
        known, place = np.unique(inputs, return_inverse=True)
        with_, without = np.bincount(place[toxic[rows]], minlength=len(known)), np.bincount(place[~toxic[rows]], minlength=len(known))
        share, other = with_ / max(1, toxic.sum()), without / max(1, (~toxic).sum())
        kept = np.flatnonzero((with_ >= LEAST_TEXTS) & (share > 20 * other) & (with_ > 20 * without))
        position = np.full(len(known), -1)
        position[kept] = np.arange(len(kept))
        place = position[place]
        rows, place = rows[place >= 0], place[place >= 0]
        if levels == 1 < spread:  # labels that only say toxic or not: the more such words, the higher the grade
            counts = np.bincount(rows, minlength=len(grades))
            cuts = np.quantile(counts[toxic], np.arange(1, spread) / spread) if toxic.any() else []
            grades, levels = np.where(toxic, 1 + np.searchsorted(cuts, counts), 0), spread

        targets = grades[:, None] > np.arange(levels)
        theta = np.concatenate([np.ones(len(kept)), [2.0], np.zeros(levels - 1)])  # weights, first threshold, log steps
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            weights, gaps = theta[:len(kept)], np.exp(theta[len(kept) + 1:])
            model = cls(known[kept], weights, theta[len(kept)] + np.concatenate([[0], np.cumsum(gaps)]))
            error = (model.above(np.bincount(rows, weights[place], len(grades))) - targets) / len(grades)
            thresholds = -error.sum(axis=0)
            later = np.cumsum(thresholds[::-1])[::-1]
            gradient = np.concatenate([np.bincount(place, error.sum(axis=1)[rows], len(kept)) + decay / max(1, len(kept)) * weights,
                                       later[:1], later[1:] * gaps])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        return model


def fit_toxicity(documents: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade",
                 training_texts: int = TRAINING_TEXTS) -> OrdinalModel:
    """Fit on at most ``training_texts`` texts with a grade from 0 (clean) up, chosen by the hash of their key."""
    chosen = (grades.where(F.col(grade).isNotNull() & F.col(key).isNotNull()).select(key, grade)
                    .orderBy(F.xxhash64(key), grade).limit(training_texts))

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            rows, found = word_inputs(batch.column(text))
            bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield pa.record_batch([batch.column(grade).cast(pa.int32()),
                                   pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                                  names=["grade", "inputs"])

    found = (documents.select(key, text).join(F.broadcast(chosen), key).select(grade, text)
                      .mapInArrow(inputs, "grade int, inputs binary").toArrow())
    sets = [np.frombuffer(x, np.uint64) for x in found["inputs"].to_pylist()]
    return OrdinalModel.fit(np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
                            np.concatenate([*sets, np.zeros(0, np.uint64)]), found["grade"].to_numpy())


def score_toxicity(documents: DataFrame, model: OrdinalModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, severity (expected grade) and toxic (a grade above 0 is likelier than not)."""
    shared = documents.sparkSession.sparkContext.broadcast((model.inputs, model.weights, model.thresholds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = OrdinalModel(*shared.value)
        for batch in (part for whole in batches for part in slices(whole, text)):
            above = known.above(known.sums(batch.column(text)))
            yield pa.record_batch([batch.column(key), pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5)],
                                  names=[key, "severity", "toxic"])

    return documents.select(key, text).mapInArrow(
        score, f"`{key}` {documents.schema[key].dataType.simpleString()}, severity double, toxic boolean")
