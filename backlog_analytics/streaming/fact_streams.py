"""A live current-list-size tile fed by fact rows as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_analytics.streaming.common import (
    publish_version, read_latest_version, read_parquet_stream, run_until_drained)


def latest_total_tile(spark: SparkSession, fact_dir: str, output_dir: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Maintain (latest_snapshot, latest_total_wait_list, rows_in_snapshot) as fact rows arrive.

    State is one running total per snapshot date (bounded by the number of
    dates). After each batch the tile is the newest date's totals, so a later
    date replaces an earlier one and rows for older dates change nothing. Live
    readers get it from :func:`~backlog_analytics.streaming.common.read_latest_version`.
    """
    rows = read_parquet_stream(spark, fact_dir, files_per_batch)
    per_date = rows.groupBy("archive_date").agg(F.sum("total").alias("latest_total_wait_list"),
                                                F.count(F.lit(1)).alias("rows_in_snapshot"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        newest = batch.orderBy(F.col("archive_date").desc()).limit(1)
        publish_version(newest.withColumnRenamed("archive_date", "latest_snapshot"), batch_id, output_dir)

    run_until_drained(per_date.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return read_latest_version(spark, output_dir)
