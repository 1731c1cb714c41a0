"""Deterministic, gap-free row numbers over a global sort, without a one-task window.

A plain ``row_number()`` over an unpartitioned window pulls every row into a
single task. Instead the rows are range-partitioned on the sort key (Spark
samples the key, so a hot value does not make one huge partition when the key
is unique), sorted within partitions, and numbered locally; a tiny table of
per-partition counts (one row per partition, a bound we choose) is broadcast
to turn local numbers into global ones. Unless ``num_partitions`` is given,
the range exchange is sized by adaptive execution: it starts from
``spark.sql.shuffle.partitions`` (size that ceiling to the data) and coalesces
adjacent ranges to the advisory partition size, which keeps the ranges in
order.

The sorted, locally numbered rows are written once with ``checkpoint()`` to
the shared folder named by ``spark.checkpoint.dir``. Both the partition counts
and the final numbering read that one copy, so they cannot disagree, and a
lost executor re-reads the checkpoint instead of re-sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.session import checkpoint_root


def add_row_ids(df: DataFrame, order_by: list[str | Column], id_col: str = "id", start: int | Column = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + zero-based position of the row in ``order_by`` order."""
    spark = df.sparkSession
    ranged = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
              else df.repartitionByRange(*order_by))
    ordered = ranged.sortWithinPartitions(*order_by)
    checkpoint_root(spark)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_local", F.monotonically_increasing_id()
                                 - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                     .checkpoint())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
                  .drop("_pid", "_local", "_offset"))
