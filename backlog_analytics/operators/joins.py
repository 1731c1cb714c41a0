"""Join helpers: a size check before broadcasting, and a small filter for rows that match too many keys to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
#: Bits a key of the filter in :func:`mark_likely`, and the most in all (128 MB).
KEY_BITS = 16
MOST_BITS = 1 << 30
_BITMAP = 1 << 15  # bits in one of Spark's bitmaps


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count is one cheap job over a lookup-sized input. Beyond the bound the
    frame is returned as is and the planner (with AQE) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _word(i: Column) -> Column:
    """Four bytes of the column ``bitmap`` as one integer. Looking up a bit in an array of them copies nothing."""
    value = F.conv(F.hex(F.substring(F.col("bitmap"), i * 4 + 1, F.lit(4))), 16, 10).cast("bigint")
    return (value - F.when(value >= 1 << 31, F.lit(1 << 32)).otherwise(F.lit(0))).cast("int")


def mark_likely(df: DataFrame, keys: DataFrame, on: list[str], name: str, n_keys: int) -> DataFrame:
    """Add the boolean ``name``: true for all rows that match ``keys`` in the columns ``on``, and for few others.

    So a join need only shuffle the marked rows. The keys' hashes are set in bitmaps, which are broadcast: two to four bytes
    a key, sized for ``n_keys``. A wrong number only changes how many other rows are marked.
    """
    free = "_" * (1 + max(map(len, df.columns)))  # longer than any name in use
    bits = min(MOST_BITS, max(_BITMAP, 1 << (KEY_BITS * n_keys).bit_length()))
    place = F.pmod(F.xxhash64(*on), F.lit(bits))
    maps = (keys.select(place.alias("place")).select("place", F.shiftright("place", 15).alias(free + "map"))
                .repartition(free + "map")  # else each task would send a bitmap for nearly every key of its own
                .groupBy(free + "map").agg(F.bitmap_construct_agg(F.col("place") % _BITMAP).alias("bitmap"))
                .select(free + "map", F.transform(F.sequence(F.lit(0), F.lit(_BITMAP // 32 - 1)), _word).alias(free + "bits")))
    at = (F.col(free + "place") % _BITMAP).cast("int")
    bit = F.getbit(F.get(free + "bits", F.shiftright(at, 5)), at.bitwiseAND(31).bitwiseXOR(24))  # a word's first byte is its highest
    return (df.withColumn(free + "place", place)
              .join(F.broadcast(maps), F.shiftright(free + "place", 15) == F.col(free + "map"), "left")
              .select(*df.columns, F.coalesce(bit == 1, F.lit(False)).alias(name)))


def with_keys(df: DataFrame, keys: DataFrame, on: list[str], max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The rows of ``df`` that match ``keys`` in the columns ``on``; no others are shuffled, or few."""
    n = keys.count()
    if n <= max_rows:
        return df.join(F.broadcast(keys), on, "left_semi")
    return mark_likely(df, keys, on, "_likely", n).where("_likely").drop("_likely").join(keys, on, "left_semi")
