"""Write a corpus as token-id files and read them back: one wavelet matrix per shard, documents in key order.

A shard is one Parquet file of one row, so any store that Spark can write holds it and a lost task leaves no half
file. It carries the bit planes with their counts, the keys and lengths of its documents, and where it stands in its
part of the corpus. :func:`read_matrix` gives token access, counting and occurrence lookup on one shard.

Null and empty texts are documents of the end id alone. Documents with equal keys stay apart, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from backlog_analytics.llm.tokens import word_encoder
from backlog_analytics.llm.wavelet import WaveletMatrix
from backlog_analytics.llm.words import slices

SHARD_TOKENS = 1 << 21
_SHARD = ("part int, first bigint, size bigint, keys array<{kind}>, lengths array<bigint>, zeros array<bigint>, "
          "planes binary, ones binary")


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 2, key: str = "doc_id",
                      text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, add ``end_id``, and write shards of about ``shard_tokens`` ids under the new folder ``path``."""
    end, field = np.uint32(end_id).tobytes(), documents.schema[key]
    schema = _SHARD.format(kind=field.dataType.simpleString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            row = [part, first, matrix.size, pa.concat_arrays(keys).to_pylist(), [len(x) // 4 for x in ids],
                   matrix.zeros.tolist(), matrix.planes.tobytes(), matrix.ones.tobytes()]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(keys[0].type), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)],
                                   names=["part", "first", "size", "keys", "lengths", "zeros", "planes", "ones"])

        for batch in (part_ for whole in batches for part_ in slices(whole, text, 1 << 20)):
            keys.append(batch.column(key))
            for value in batch.column(text).to_pylist():
                ids.append(encoder.encode(value) + end)
                held += len(ids[-1]) // 4
            if held >= shard_tokens:
                yield shard()
                first, held = first + held, 0
                keys.clear()
                ids.clear()
        if ids:
            yield shard()

    (documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key).mapInArrow(encode, schema)
              .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_matrix(shard: Row) -> WaveletMatrix:
    """The wavelet matrix in one row of the files."""
    levels = len(shard.zeros)
    return WaveletMatrix(shard.size, np.frombuffer(shard.planes, np.uint8).reshape(levels, -1), np.array(shard.zeros),
                         np.frombuffer(shard.ones, np.uint32).reshape(levels, -1))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document in the files: ``key``, start (ids of all documents before it), n_tokens, ids (32-bit)."""
    shards = spark.read.parquet(path)
    kind = shards.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = Row(**{name: batch.column(name)[at].as_py() for name in batch.schema.names})
                ids = read_matrix(row).values().astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pa.record_batch([pa.array([row.part] * len(ends), pa.int32()),
                                       pa.array(row.keys, batch.schema.field("keys").type.value_type),
                                       pa.array(starts + row.first), pa.array(row.lengths, pa.int64()),
                                       pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                                      names=["part", key, "_start", "n_tokens", "ids"])

    found = shards.mapInArrow(decode, f"part int, `{key}` {kind}, _start bigint, n_tokens bigint, ids binary")
    # One row for each part: a few thousand for any corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("size").alias("_size"))
                   .select("part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")))
    return found.join(F.broadcast(parts), "part").select(key, (F.col("_start") + F.col("_before")).alias("start"),
                                                         "n_tokens", "ids")
