"""Exact top-k search by inner product over whole-number vectors with a vector-approximation file.

The approximation holds one byte for each component: the cell that it lies in, where 256 cells cover all values. Cells are
scanned first. A cell's centre and width bound each component, and so each score. Exact vectors are then read only for rows
whose highest possible score reaches the kth lowest possible one, as no others can be among the best.

Copies of a vector score alike, so only those with the smallest keys, as many as can be found, take part. Vectors that are
null or hold null or non-finite components take no part, nor do rows without a key. Rows with equal keys count as one, that
with the largest vector. Vectors only meet others of their own dimension. Scores must fit in 64 bits; equal ones go to the
smaller key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.llm.vector_blocks import BLOCK, scan_blocks, whole_components
from backlog_analytics.session import checkpoint_root

CELLS = 256  # one byte
QUERIES = 64  # scored together
_FOUND = "query_id bigint, id bigint, middle double, slack double"


def whole_vectors(vectors: DataFrame, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(``scale`` * x), one row an id."""
    whole, usable = whole_components(vector, scale)
    return (vectors.where(F.col(key).isNotNull() & usable).groupBy(F.col(key).alias("id")).agg(F.max(whole).alias("vector")))


class CellBlock:
    """The approximations of a block of vectors of one dimension, by column."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.cells = rows["id"].to_numpy(np.int64), np.stack(rows["cells"]).T.astype(float) + CELLS // 2

    def candidates(self, queries: pd.DataFrame, low: int, width: int, k: int) -> Iterator[tuple]:
        """(query id, id, middle of the score's bounds, slack to either side) of rows that may be among a query's ``k`` best."""
        for start in range(0, len(queries), QUERIES):
            ids, part = queries["id"].iloc[start:start + QUERIES], np.stack(queries["vector"].iloc[start:start + QUERIES]).astype(float)
            lengths, largest = np.abs(part).sum(axis=1), abs(low) + width * CELLS
            rounding = largest * 1e-12 if largest * lengths.max(initial=0) >= 2 ** 52 else 0
            slack = lengths * ((width - 1) / 2 + rounding)
            middles = part @ self.cells * width + part.sum(axis=1, keepdims=True) * (low + (width - 1) / 2)
            for query, middle, more in zip(ids, middles, slack):
                middle[self.ids == query] = -np.inf
                kth = np.partition(middle, -k)[-k] if len(middle) > k else -np.inf
                for row in np.flatnonzero((middle >= kth - 2 * more) & (middle > -np.inf)):
                    yield query, self.ids[row], middle[row], more


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, cells: int = CELLS, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each row ``is_query``.

    ``vectors`` has ``id`` and ``vector`` (whole numbers), as from :func:`whole_vectors`. Fewer ``cells`` than a byte holds
    make the approximation coarser.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.withColumn("size", F.size("vector")).checkpoint()
    low, high = vectors.agg(F.coalesce(F.min(F.array_min("vector")), F.lit(0)), F.coalesce(F.max(F.array_max("vector")), F.lit(0))).first()
    width = -(-(high - low + 1) // cells)
    cell = lambda x: (F.call_function("div", x - F.lit(low), F.lit(width)) - CELLS // 2).cast("tinyint")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    approximations = (vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1)  # a query's own row doesn't count
                             .select("id", "size", F.transform("vector", cell).alias("cells")))
    queries = vectors.where(is_query)

    found = scan_blocks(approximations, queries, CellBlock, lambda rows, part: rows.candidates(part, low, width, k), _FOUND, block)
    by_middle = Window.partitionBy("query_id").orderBy(F.desc("middle"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kth = F.coalesce(F.nth_value("middle", k).over(by_middle), F.lit(float("-inf")))
    left = found.withColumn("kth", kth).where(F.col("middle") >= F.col("kth") - 2 * F.col("slack")).select("query_id", "id")

    score = F.aggregate(F.zip_with("vector", "query", lambda x, y: x * y), F.lit(0).cast("bigint"), lambda total, x: total + x)
    exact = (left.join(vectors.select("id", "vector"), "id")
                 .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
                 .select("query_id", F.col("id").alias("vec_id"), score.alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return exact.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
