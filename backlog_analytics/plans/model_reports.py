"""Star schema, dashboard interactions and series analytics over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlog_analytics.operators import clusters, forecast, model, series
from backlog_analytics.sources.tables import read_fact


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed fact of the star schema (dimension keys in place of labels)."""
    return model.star_schema(read_fact(spark, data_dir))["fact"]


def write_star_schema_job(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, int]:
    """Write the fact and the five dimensions as Parquet tables under ``output_dir``."""
    star = model.star_schema(read_fact(spark, data_dir))
    counts = {}
    for name, frame in star.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        frame.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    return counts


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot date with calendar attributes."""
    return model.date_dimension(read_fact(spark, data_dir))


def specialty_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per specialty with its usual group and a surrogate key."""
    return model.specialty_dimension(read_fact(spark, data_dir))


def drilldown_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest subtotals down specialty, age, band and case type."""
    return model.drilldown_matrix(read_fact(spark, data_dir))


def cross_filter_totals(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Every dimension's member totals under one slicer selection."""
    return model.cross_filter_totals(read_fact(spark, data_dir), selection)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing month ends and off-month-end snapshots."""
    return series.snapshot_gaps(read_fact(spark, data_dir))


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current runs of rises per specialty."""
    return series.growth_streaks(read_fact(spark, data_dir))


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series values far from their series' median."""
    return series.series_anomalies(read_fact(spark, data_dir))


def waitlist_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month forecasts per specialty and case type."""
    return forecast.waitlist_forecast(read_fact(spark, data_dir))


def forecast_backtest_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the forecast on the last six month ends, beside the last-value forecast."""
    return forecast.forecast_backtest(read_fact(spark, data_dir))


def specialty_wait_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Specialties clustered by their current band mix."""
    return clusters.kmeans_band_mix(read_fact(spark, data_dir), k)
