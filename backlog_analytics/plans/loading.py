"""Fact-table loads: conform and load, reload from the CSV export, snapshot upserts, renumbering.

The ``*_job`` functions perform the writes; the others return the rows those
writes would hold, for inspection and testing. Intermediate results that are
read twice are cut from their lineage with ``checkpoint()`` in the shared
folder named by ``spark.checkpoint.dir``, so a lost executor recomputes from
the checkpoint rather than from the raw extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_analytics.operators import loading
from backlog_analytics.plans import ingest
from backlog_analytics.session import checkpoint_root, run_folder
from backlog_analytics.sources.tables import FACT_COLUMNS, read_fact


def conform_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned extracts under the fact contract, rejects marked with a reason."""
    return loading.conform_fact(ingest.cleaned_extracts(spark, data_dir))


def load_fact_table_job(spark: SparkSession, conformed: DataFrame, database: str, table: str = "patient_waitlist",
                        quarantine: str = "patient_waitlist_rejects") -> dict:
    """Create the database if absent, replace the fact table (partitioned by snapshot date)
    with the accepted rows, and write the rejects with their reasons to a quarantine table."""
    checkpoint_root(spark)
    conformed = conformed.checkpoint()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    accepted = conformed.where(F.col("reject_reason").isNull()).select(*FACT_COLUMNS)
    (accepted.write.mode("overwrite").partitionBy("archive_date").format("parquet")
        .saveAsTable(f"{database}.{table}"))
    conformed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").format("parquet") \
        .saveAsTable(f"{database}.{quarantine}")
    return {"accepted": spark.table(f"{database}.{table}").count(),
            "rejected": spark.table(f"{database}.{quarantine}").count()}


def load_fact_from_clean_export(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Write the cleaned export as headed CSV, read it back by header name, and conform it.

    Binding by name means reordered export columns change nothing.
    """
    export_path = export_path or run_folder(spark, "clean-export")
    ingest.write_cleaned(ingest.cleaned_extracts(spark, data_dir), export_path, fmt="csv")
    return loading.conform_fact(loading.read_clean_export(spark, export_path))


def replace_snapshots_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with every snapshot date carried by the new extracts replaced by their accepted rows."""
    accepted = conform_fact_load(spark, data_dir).where(F.col("reject_reason").isNull())
    return loading.replace_snapshots(read_fact(spark, data_dir), accepted)


def replace_snapshot_partitions_job(spark: SparkSession, fact_path: str, conformed: DataFrame,
                                    quarantine_path: str, load_id: str) -> dict:
    """Overwrite only the snapshot partitions the new rows carry; other snapshots stay untouched.

    Uses dynamic partition overwrite on a Parquet table partitioned by
    ``archive_date``. New ids continue after the largest id kept outside those
    partitions, so rerunning after a stop rewrites the same partitions with the
    same rows. Rejects go to the folder of ``quarantine_path`` for ``load_id``,
    which only a rerun under the same id replaces.
    """
    checkpoint_root(spark)
    conformed = conformed.checkpoint()
    accepted = conformed.where(F.col("reject_reason").isNull())
    merged = loading.replace_snapshots(spark.read.parquet(fact_path), accepted)
    loaded = merged.where(F.col("origin") == "loaded").select(*FACT_COLUMNS).checkpoint()
    (loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_date").parquet(fact_path))
    (conformed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite")
        .parquet(f"{quarantine_path}/load={load_id}"))
    return {"loaded": loaded.count(), "rows": spark.read.parquet(fact_path).count()}


def renumber_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with a deterministic ``new_id`` in load order."""
    return loading.renumber(read_fact(spark, data_dir))


def renumber_fact_rows_job(spark: SparkSession, data_dir: str, output_path: str) -> int:
    """Write the renumbered fact table and return its row count."""
    renumber_fact_rows(spark, data_dir).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path).count()


def remap_fact_specialty_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their group re-attached from the current lookup."""
    return loading.remap_groups(read_fact(spark, data_dir), ingest.specialty_mapping(spark, data_dir))


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact totals against totals recomputed from the cleaned extracts, per snapshot and case type."""
    return loading.reconcile(read_fact(spark, data_dir), ingest.cleaned_extracts(spark, data_dir))
