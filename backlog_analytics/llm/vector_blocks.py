"""Let every query meet every vector, block by block, without sending a vector more than once.

Vectors are dealt into blocks of bounded size, one to a task. A task first gets the vectors of its block and then all
queries, one batch after another, so it holds one block at a time. Only what a search finds in a block goes on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 22  # components of all vectors in a block


def whole_components(vector: str, scale: float) -> tuple[Column, Column]:
    """A vector's components x as floor(``scale`` * x), and whether all of them are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < math.inf))
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale)), F.coalesce(finite, F.lit(False))


def scan_blocks(vectors: DataFrame, queries: DataFrame, load: Callable[[pd.DataFrame], Any],
                search: Callable[[Any, pd.DataFrame], Iterator[tuple]], found: str, block: int = BLOCK) -> DataFrame:
    """The rows ``found`` (a schema) by ``search`` in every block for every batch of ``queries`` of its dimension.

    Both tables have ``id`` and ``size`` (the dimension). ``load`` makes a block of the rows of ``vectors`` in it.
    """
    rows, components = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Small tables too are dealt over all cores.
    blocks = max(1, math.ceil(components / block), min(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / 1024)))
    dealt = (vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "*")
                    .unionByName(queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                                F.lit(True).alias("is_query"), "*"), allowMissingColumns=True)
                    .repartitionById(blocks, "block").sortWithinPartitions("size", "block", "is_query"))
    names = [column.split()[0] for column in found.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, held, loaded = None, [], None
        for batch in batches:
            for (size, number, is_query), part in batch.groupby(["size", "block", "is_query"]):
                if (size, number) != here:
                    here, held, loaded = (size, number), [], None
                if not is_query:
                    held.append(part)
                elif held or loaded is not None:
                    if held:
                        loaded, held = load(pd.concat(held)), []
                    yield pd.DataFrame(list(search(loaded, part)), columns=names).convert_dtypes()

    return dealt.mapInPandas(run, found)
