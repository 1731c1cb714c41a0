"""The ingest-and-clean job and the reports built on the cleaned extracts.

The landed extract lines live in ``inpatient_lines`` and ``outpatient_lines``
(one row per physical line, text as read) and the lookup in
``specialty_map``. The cleaned table is a lazy DataFrame; :func:`write_cleaned`
persists it once so later reports read the written table instead of
recomputing the clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlog_analytics.operators import cleaning, report
from backlog_analytics.session import checkpoint_root
from backlog_analytics.sources import mapping as mapping_source
from backlog_analytics.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The inpatient and outpatient line tables."""
    return read_table(spark, data_dir, "inpatient_lines"), read_table(spark, data_dir, "outpatient_lines")


def specialty_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised specialty lookup."""
    return mapping_source.load_specialty_mapping(read_table(spark, data_dir, "specialty_map"))


def cleaned_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extract families stacked, cleaned, deduplicated and mapped to groups."""
    inpatient, outpatient = read_lines(spark, data_dir)
    return cleaning.clean_extracts(inpatient, outpatient, mapping=specialty_mapping(spark, data_dir))


def filled_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked rows up to the filling of defaults: no lineage, before dedup and mapping."""
    inpatient, outpatient = read_lines(spark, data_dir)
    stacked = cleaning.stack_extracts(inpatient, outpatient)
    return cleaning.normalise_extracts(stacked).select(*cleaning.RAW_COLUMNS)


def write_cleaned(cleaned: DataFrame, path: str, fmt: str = "parquet") -> dict:
    """Write the cleaned table with every column, then report what deduplication did.

    ``fmt='csv'`` writes a headed, double-quote-escaped CSV export. Returns the
    row count read back from the written table.
    """
    writer = cleaned.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
        rows = cleaned.sparkSession.read.option("header", True).csv(path).count()
    else:
        writer.parquet(path)
        rows = cleaned.sparkSession.read.parquet(path).count()
    return {"path": path, "rows": rows}


def clean_waitlist_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned extracts (see :func:`backlog_analytics.operators.cleaning.clean_extracts`)."""
    return cleaned_extracts(spark, data_dir)


def extract_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stacked rows the deduplication removes and keeps."""
    return cleaning.duplicate_audit(filled_extracts(spark, data_dir))


def cleaned_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per cleaned column, only those above zero."""
    return cleaning.missing_values(cleaned_extracts(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, date range, specialties and case types of the cleaned extracts."""
    return cleaning.dataset_overview(cleaned_extracts(spark, data_dir))


def load_specialty_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup with normalised keys and groups."""
    return specialty_mapping(spark, data_dir)


def mapping_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys that occur more than once."""
    return mapping_source.mapping_key_conflicts(specialty_mapping(spark, data_dir))


def run_clean_job(spark: SparkSession, data_dir: str, output_path: str, fmt: str = "parquet") -> dict:
    """Clean, write the cleaned table and return the duplicate audit with the written row count."""
    audit = extract_duplicate_audit(spark, data_dir).first()
    written = write_cleaned(cleaned_extracts(spark, data_dir), output_path, fmt)
    return {"duplicates_removed": audit["duplicates_removed"], "rows_remaining": audit["rows_remaining"],
            **written}


def eda_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-section profiling report over the cleaned extracts, as one table.

    The cleaned rows are checkpointed once, so the sections read them instead
    of re-running the clean eight times.
    """
    checkpoint_root(spark)
    return report.eda_summary(cleaned_extracts(spark, data_dir).checkpoint())
