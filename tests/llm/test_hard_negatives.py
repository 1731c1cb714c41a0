"""Hard negatives against a version that scores every pair of rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from backlog_analytics.llm.hard_negatives import ColumnBlock, hard_negatives, labelled_vectors


def whole_rows(embeddings):
    """Label and whole-number vector of each usable row."""
    return {r.vec_id: (r.label, [math.floor(256 * x) for x in r.embedding]) for r in embeddings.collect() if r.label is not None
            and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}


def mined(rows, is_anchor, positives=5, negatives=3):
    """``rows`` maps an id to its label and whole-number vector."""
    out = set()
    for a, (label, anchor) in rows.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), b, other) for b, (other, v) in rows.items()
                        if b != a and len(v) == len(anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(n, b) for n, b, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out |= {(a, positive, rank, b, -p, -n) for rank, (n, b) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_embeddings(spark, data_root, name):
    folder = os.path.join(data_root, name)
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = whole_rows(embeddings)
    found = hard_negatives(labelled_vectors(embeddings), F.col("id") % 50 == 0).collect()
    want = mined(rows, lambda a: a % 50 == 0)
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 0


def test_many_blocks_ties_and_odd_rows(spark):
    random = np.random.default_rng(3)
    rows = {i: (int(random.integers(3)), random.integers(-3, 9, 4).tolist()) for i in range(300)}
    rows |= {i: (i % 2, [5, 5, 5, 5]) for i in range(300, 500)}  # one vector many times
    rows |= {500: (1, [7]), 501: (1, [8]), 502: (0, [6]), 503: (0, []), 504: (1, []), 505: (1, [2 ** 30, 1]), 506: (1, [2 ** 29, 3]), 507: (0, [2 ** 28 + 1, 5])}
    given = [(i, label, [float(x) for x in v], "x") for i, (label, v) in rows.items()]
    unusable = [(600, 1, None, "x"), (None, 1, [1.0] * 4, "x"), (601, None, [1.0] * 4, "x"), (602, 1, [1.0, None, 1.0, 1.0], "x"),
                (603, 1, [math.nan] * 4, "x"), (604, 1, [math.inf] * 4, "x")]
    table = spark.createDataFrame(given + given[:50] + unusable, "key int, kind int, v array<double>, id string")
    vectors = labelled_vectors(table, 1.0, "key", "v", "kind")
    found = hard_negatives(vectors, F.col("id") % 5 == 0, block=400).collect()
    want = mined(rows, lambda a: a % 5 == 0)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert hard_negatives(vectors.limit(0), F.col("id") % 5 == 0).collect() == []


def test_bounds_leave_few_candidates():
    """Vectors with few large components are told apart before most columns are read."""
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(2000, 32)) * 4.0 ** -np.arange(32) * 1000).astype(np.int64)
    block, left = ColumnBlock(pd.DataFrame({"id": range(2000), "label": 0, "vector": list(vectors)})), []

    def wanted(least, most):
        keep = most >= np.partition(least, -5)[-5]
        left.append(keep.sum())
        return keep

    rows, scores = block.scores(vectors[7], np.arange(2000), wanted)
    assert left[0] < 50 and (scores == vectors[rows] @ vectors[7]).all()
