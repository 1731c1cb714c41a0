"""Named Parquet tables under one data folder, and the fact table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("archive_date", T.DateType()),
    T.StructField("case_type", T.StringType()),
    T.StructField("specialty_name", T.StringType()),
    T.StructField("age_profile", T.StringType()),
    T.StructField("time_bands", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("specialty_group", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (local path or any Hadoop URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded snapshot fact table ``waitlist_fact``."""
    return read_table(spark, data_dir, "waitlist_fact")
