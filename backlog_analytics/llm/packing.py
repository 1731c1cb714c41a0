"""Pack tokenised documents into training sequences of fixed capacity by the sum-of-squares rule.

Documents longer than a sequence are cut into full pieces plus a rest. Each piece then goes to the open sequence, or
a new one, for which the squared numbers of open sequences per remaining gap add up to the least. Keeping those
counts even leaves a fitting gap for whatever comes next. Pieces shorter than an eighth of a sequence come last,
longest first, and close the gaps that are left.

The rule needs only lengths, so token ids never travel: pieces are dealt at random into shards of bounded size,
which are packed on their own. A shard leaves only a few sequences partly filled.

Null and empty texts are documents with the end id alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.llm.tokens import word_encoder
from backlog_analytics.llm.words import slices
from backlog_analytics.session import checkpoint_root

CAPACITY = 2048
SHARD_PIECES = 50_000


def token_pieces(documents: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, ``end_id`` after each, in pieces of at most ``capacity``.

    Columns: ``key``, piece (from 0), start (the document's ids before it), length, ids (unsigned 32-bit integers).
    """
    end, width = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary).encode
        for batch in (part for whole in batches for part in slices(whole, text)):
            rows, pieces, starts, ids = [], [], [], []
            for row, value in enumerate(batch.column(text).to_pylist()):
                tokens = encode(value) + end
                for piece, at in enumerate(range(0, len(tokens), width)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(tokens[at:at + width])
            yield pa.record_batch([batch.column(key).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()),
                                   pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array(ids, pa.binary())], names=[key, "piece", "start", "length", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order by the sum-of-squares rule."""
    gaps = np.zeros(capacity + 1, np.int64)  # how many open sequences have each gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made, never = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0, 1 << 60
    for i, size in enumerate(lengths.tolist()):
        before, after = gaps[size:capacity], gaps[:capacity - size]
        # The change in the sum of squares less one; a sequence that is full no longer counts.
        change = np.where(before > 0, 2 * (after - before) + 1, never)
        if size < capacity and before[0] > 0:
            change[0] = -2 * before[0]
        best = int(change.argmin()) if len(change) else -1
        if best < 0 or change[best] > 2 * gaps[capacity - size]:
            gap, sequence[i], made = capacity, made, made + 1
        else:
            gap = size + best
            gaps[gap] -= 1
            sequence[i] = open_by_gap[gap].pop()
        offset[i] = capacity - gap
        if gap > size:
            gaps[gap - size] += 1
            open_by_gap[gap - size].append(int(sequence[i]))
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Pass keys and lengths here and leave the ids behind; :func:`build_sequences` brings them together. The rows are
    checkpointed once, so that a lost executor can't change how they are dealt out.
    """
    checkpoint_root(pieces.sparkSession)
    kept = pieces.checkpoint()
    shards = max(1, math.ceil(kept.count() / shard_pieces))
    dealt = (kept.withColumn("_row", F.monotonically_increasing_id())
                 .withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards))))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        sizes = rows["length"].to_numpy()
        order = np.random.default_rng(0).permutation(len(rows))
        small = sizes[order] * 8 < capacity
        order = np.concatenate([order[~small], order[small][np.argsort(-sizes[order][small], kind="stable")]])
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        sequence[order], offset[order] = place(sizes[order], capacity)
        rows["sequence_id"], rows["offset"] = rows["_shard"] * (1 << 32) + sequence, offset
        return rows.drop(columns=["_row", "_shard"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_shard").applyInPandas(pack, f"{columns}, sequence_id bigint, offset bigint")


def build_sequences(pieces: DataFrame, placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The training sequences themselves: sequence_id and its ids, from :func:`token_pieces` and their places."""
    return (pieces.select(key, "piece", "ids").join(placed.select(key, "piece", "sequence_id", "offset"), [key, "piece"])
                  .groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
                  .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p.ids)).alias("ids")))
