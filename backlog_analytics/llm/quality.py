"""Score the quality of texts with a factorisation machine.

Its inputs are hashed words and binned structure statistics (capitals, symbols, repeated words, word and line
lengths). Besides a weight, each input has a short vector, and the product of two vectors weighs the pair. The sum
over all pairs takes linear time: half of (the squared sum of the vectors less the sum of their squares).

The model is fitted on a bounded sample of labelled texts and then scores every text. Null and empty texts have
structure inputs only and so get a score too.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.llm.words import Words, slices, utf8

BUCKETS = 1 << 18
FACTORS = 8
TRAINING_TEXTS = 2_000
BINS = 12
#: Shares of a text that are binned: characters of a class among all, then distinct words among words.
_CLASSES = (str.isupper, str.isdigit, lambda c: not c.isalnum() and c not in " \n.,", lambda c: c == "|", lambda c: c == "\n")
_MASKS = [np.array([b < 128 and test(chr(b)) for b in range(256)]) for test in _CLASSES]
_EDGES = np.array([0.0, 0.003, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
WIDTH = BUCKETS + (len(_CLASSES) + 3) * BINS


def text_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of each row as (row bounds, positions, values): hashed words, then one bin for each statistic."""
    words, n = Words(texts), len(texts)
    keys, counts = np.unique((words.rows.astype(np.uint64) << np.uint64(18)) | (words.hashes % np.uint64(BUCKETS)),
                             return_counts=True)
    rows, places = (keys >> np.uint64(18)).astype(np.int64), (keys % np.uint64(BUCKETS)).astype(np.int64)
    distinct, total = np.bincount(rows, minlength=n), np.diff(words.bounds)
    values = counts / np.sqrt(np.maximum(np.bincount(rows, counts.astype(float) ** 2, n), 1))[rows]

    data, offsets = utf8(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(mask[data])])[offsets]) / sizes for mask in _MASKS]
    bins = [np.searchsorted(_EDGES, s) for s in (*shares, distinct / np.maximum(total, 1))]
    lengths = np.diff(np.concatenate([[0], np.cumsum(words.lengths)])[words.bounds]) / np.maximum(total, 1)
    bins += [np.minimum(lengths, BINS - 1).astype(int), np.minimum(np.log2(total + 1), BINS - 1).astype(int)]
    stats = np.stack([BUCKETS + i * BINS + b for i, b in enumerate(bins)], axis=1).ravel()

    order = np.argsort(np.concatenate([rows, np.repeat(np.arange(n), len(bins))]), kind="stable")
    places, values = np.concatenate([places, stats])[order], np.concatenate([values, np.ones(len(stats))])[order]
    return np.concatenate([[0], np.cumsum(distinct + len(bins))]), places, values.astype(np.float32)


class FactorisationMachine:
    """``bias``, one weight and ``FACTORS`` factors for each input."""

    def __init__(self, bias: float, weights: np.ndarray):
        self.bias, self.weights = bias, weights

    def scores(self, bounds: np.ndarray, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row; every row has some input."""
        parts = self.weights[places] * values[:, None]
        squares = np.add.reduceat((parts[:, 1:] ** 2).sum(axis=1), bounds[:-1])
        sums = np.add.reduceat(parts, bounds[:-1])
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2

    @classmethod
    def fit(cls, bounds: np.ndarray, places: np.ndarray, values: np.ndarray, labels: np.ndarray, steps: int = 40,
            rate: float = 0.05, decay: float = 2e-3, least_rows: int = 8) -> "FactorisationMachine":
        """Adam over all rows at once on the log loss; inputs in fewer than ``least_rows`` rows keep weight 0."""
        used, place, seen = np.unique(places, return_inverse=True, return_counts=True)
        keep = seen[place] >= least_rows
        keep[bounds[:-1]] |= np.add.reduceat(keep.astype(int), bounds[:-1]) == 0
        rows = np.repeat(np.arange(len(labels)), np.diff(bounds))[keep]
        used, place = np.unique(places[keep], return_inverse=True)
        values = values[keep]
        bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
        by_input = np.argsort(place, kind="stable")
        first = np.searchsorted(place[by_input], np.arange(len(used)))

        model = cls(float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
                    np.random.default_rng(0).normal(0, 0.01, (len(used), 1 + FACTORS)).astype(np.float32))
        mean, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
        for step in range(1, steps + 1):
            parts = model.weights[place] * values[:, None]
            sums = np.add.reduceat(parts, bounds[:-1])
            z = model.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1)
                                           - np.add.reduceat((parts[:, 1:] ** 2).sum(axis=1), bounds[:-1])) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels).astype(np.float32) / len(labels)
            slope = sums[rows] - parts
            slope[:, 0] = 1
            slope *= (error[rows] * values)[:, None]
            gradient = np.add.reduceat(slope[by_input], first) + decay / len(used) * model.weights
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            model.weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
            model.bias -= rate * float(error.sum())
        full = np.zeros((WIDTH, 1 + FACTORS), np.float32)
        full[used] = model.weights
        return cls(model.bias, full)


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", training_texts: int = TRAINING_TEXTS) -> "FactorisationMachine":
    """Fit on at most ``training_texts`` labelled texts, chosen by the hash of their key. Null labels take no part."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
                    .orderBy(F.xxhash64(key), label).limit(training_texts))

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            bounds, places, values = text_inputs(batch.column(text))
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.record_batch([batch.column(label).cast(pa.float32()), cut(places.astype(np.uint32)), cut(values)],
                                  names=["label", "places", "values"])

    rows = (documents.select(key, text).join(F.broadcast(chosen), key).select(label, text)
                     .mapInArrow(inputs, "label float, places binary, values binary").toArrow())
    if not len(rows):
        return FactorisationMachine(0.0, np.zeros((WIDTH, 1 + FACTORS), np.float32))
    places = [np.frombuffer(x, np.uint32) for x in rows["places"].to_pylist()]
    values = np.concatenate([np.frombuffer(x, np.float32) for x in rows["values"].to_pylist()])
    return FactorisationMachine.fit(np.concatenate([[0], np.cumsum([len(p) for p in places])]),
                                    np.concatenate(places).astype(np.int64), values, rows["label"].to_numpy())


def score_quality(documents: DataFrame, model: FactorisationMachine, text: str = "text",
                  output: str = "score") -> DataFrame:
    """Add ``output``, the chance of label 1, to every row; all other columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    @F.arrow_udf("double")  # texts stay in Arrow's buffers, which takes far less memory than Python strings
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = FactorisationMachine(*shared.value)
        for texts in batches:
            whole = pa.record_batch([texts], names=["text"])
            z = [known.scores(*text_inputs(part.column(0))) for part in slices(whole, "text")]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(z or [np.zeros(0)]), -30, 30).astype(float))))

    return documents.withColumn(output, score(F.col(text)))
