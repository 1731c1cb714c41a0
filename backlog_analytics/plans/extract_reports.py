"""Audits of the landed extract lines: delays, unrecognised bands, parse failures, unknown specialties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlog_analytics.operators import deliveries, quality
from backlog_analytics.plans.ingest import read_lines, specialty_mapping


def _stacked(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    inpatient, outpatient = read_lines(spark, data_dir)
    return quality.stack_lines({"inpatient_lines": inpatient, "outpatient_lines": outpatient}, columns)


def late_line_report(spark: SparkSession, data_dir: str, threshold_days: int = quality.LATE_AFTER_DAYS) -> DataFrame:
    """Per file and snapshot, how many lines landed late and the largest delay."""
    return quality.late_line_report(_stacked(spark, data_dir, ["source_file", "archive_date", "received_at"]),
                                    threshold_days)


def unrecognised_band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band labels the repair rules leave unrecognised."""
    return quality.unrecognised_band_labels(_stacked(spark, data_dir, ["time_bands"]))


def band_repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the band repair rules make of every raw band spelling, with line counts."""
    return quality.band_repair_coverage(_stacked(spark, data_dir, ["time_bands"]))


def line_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and number fields that hold text but fail to parse."""
    cols = ["source_file", "line_no", "archive_date", "total", "specialty_hipe"]
    return quality.line_parse_failures(_stacked(spark, data_dir, cols))


def write_parse_failures_job(spark: SparkSession, data_dir: str, quarantine_path: str) -> int:
    """Write the parse failures to a quarantine table and return how many were written."""
    line_parse_failures(spark, data_dir).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).count()


def unmapped_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract specialty labels the lookup does not map, with a likely intended key."""
    lines = _stacked(spark, data_dir, ["specialty_name", "total"])
    return quality.unmapped_specialties(lines, specialty_mapping(spark, data_dir))


def specialty_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialty labels that differ only in letter case or accents."""
    return quality.specialty_label_variants(_stacked(spark, data_dir, ["specialty_name", "total"]))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late lines have changed each snapshot's totals since they were first published."""
    return deliveries.snapshot_revisions(*read_lines(spark, data_dir))


def specialty_repairs_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose specialty label is missing or disagrees with their specialty code, with the label it usually carries."""
    return quality.specialty_repairs_by_code(_stacked(spark, data_dir, ["source_file", "line_no", "specialty_hipe", "specialty_name"]))
