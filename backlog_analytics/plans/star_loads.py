"""Incremental loads of a stored star schema: new members are added, existing keys stay, reloaded snapshots are replaced.

The star lies in six folders: one for each dimension and ``fact``, which is partitioned by ``date_key``. Dimensions hold a
key, a label and what follows from the label alone, so a load only ever appends to them. The fact comes last. A load that
stops on the way leaves members without rows at worst, and running it again gives the same star as one run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog_analytics.functions import band_sort_key
from backlog_analytics.operators import model
from backlog_analytics.operators.joins import broadcast_if_small
from backlog_analytics.operators.loading import CONFORM_FACT_LOAD_SQL
from backlog_analytics.plans.loading import conform_fact_load
from backlog_analytics.session import checkpoint_root, run_folder
from backlog_analytics.sources.tables import read_fact

#: The label that each dimension is about, and its key.
KEYS = {"archive_date": "date_key", "case_type": "case_type_key", "specialty_name": "specialty_key",
        "age_profile": "age_key", "time_bands": "band_key"}
FACT = ("id bigint, case_type_key bigint, specialty_key bigint, age_key bigint, band_key bigint, total bigint, "
        "specialty_group string, date_key bigint")


def _dimension_schema(label: str) -> str:
    more = {"archive_date": ", year int, month int, month_name string, year_month string, is_month_end boolean",
            "time_bands": ", band_order int"}
    return f"{KEYS[label]} bigint, {label} {'date' if label == 'archive_date' else 'string'}{more.get(label, '')}"


def read_star(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The dimensions, by label, and the ``fact``."""
    return {"fact": spark.read.schema(FACT).parquet(f"{path}/fact"),
            **{label: spark.read.schema(_dimension_schema(label)).parquet(f"{path}/{label}") for label in KEYS}}


def create_star(spark: SparkSession, path: str) -> None:
    """Write an empty star; fails if there is one."""
    for label in KEYS:
        spark.createDataFrame([], _dimension_schema(label)).write.parquet(f"{path}/{label}")
    spark.createDataFrame([], FACT).write.partitionBy("date_key").parquet(f"{path}/fact")


def star_members(star: dict[str, DataFrame]) -> DataFrame:
    """``dimension``, ``member`` (as text) and ``member_key`` of all dimensions."""
    return reduce(DataFrame.unionByName, [
        star[label].select(F.lit(label).alias("dimension"), F.col(label).cast("string").alias("member"), F.col(key).alias("member_key"))
        for label, key in KEYS.items()])


def _new_members(found: DataFrame, known: DataFrame, label: str) -> DataFrame:
    """Members that ``known`` lacks. Dates are their own keys; other keys go on after the largest, in order of the labels."""
    key = KEYS[label]
    old = known.select(F.col(label).alias("_old"))
    new = (found.where(F.col("dimension") == label).select(F.col("member").cast(known.schema[label].dataType).alias(label))
                .join(old, F.col(label).eqNullSafe(F.col("_old")), "left_anti"))
    if label == "archive_date":
        return model.date_dimension(new).drop("snapshot_rows").withColumn(key, F.col(key).cast("bigint"))
    largest = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    place = F.row_number().over(Window.orderBy(F.col(label).asc_nulls_first()))  # over distinct labels, not rows
    new = new.select((place + F.lit(largest)).cast("bigint").alias(key), label)
    return new.withColumn("band_order", band_sort_key(label).cast("int")) if label == "time_bands" else new


def load_star(rows: DataFrame, path: str) -> None:
    """Load fact rows into the star at ``path``: every snapshot date among them is replaced, others are not touched.

    Ids (from 1) go on after the largest one kept. A null label is a member like any other; dates are never null. Without
    rows nothing changes.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    star = read_star(spark, path)
    found = model.cross_filter_totals(rows, {}, list(KEYS)).select("dimension", "member").checkpoint()
    for label in KEYS:
        _new_members(found, star[label], label).write.mode("append").parquet(f"{path}/{label}")

    star = read_star(spark, path)
    replaced = found.where("dimension = 'archive_date'").select(model.date_key(F.col("member").cast("date")).alias("date_key"))
    largest = (star["fact"].join(broadcast_if_small(replaced), "date_key", "left_anti")
                           .agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    keyed = rows.withColumn("id", F.col("id") + largest).withColumn("date_key", model.date_key())
    for label, key in KEYS.items():
        if label != "archive_date":
            members = broadcast_if_small(star[label].select(key, F.col(label).alias("_member")))
            keyed = keyed.join(members, F.col(label).eqNullSafe(F.col("_member"))).drop("_member")
    # Each snapshot's rows go to a few tasks, so that its folder holds few files.
    (keyed.select(*star["fact"].columns).repartitionByRange("date_key", "id").write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(f"{path}/fact"))


def refresh_star(rows: DataFrame, path: str) -> DataFrame:
    """Load ``rows`` and report every member with its key before and after the load and its patients now."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    before = star_members(read_star(spark, path)).withColumnRenamed("member_key", "previous_key").checkpoint()
    load_star(rows, path)
    star = read_star(spark, path)
    labels = F.create_map(*[F.lit(x) for label, key in KEYS.items() for x in (key, label)])
    totals = (model.cross_filter_totals(star["fact"], {}, list(KEYS.values()))
                   .select(labels[F.col("dimension")].alias("dimension"), F.col("member").cast("bigint").alias("member_key"), "total_patients"))
    return (star_members(star)
            .join(before.select("dimension", F.col("previous_key").alias("member_key"), "previous_key"), ["dimension", "member_key"], "left")
            .join(totals, ["dimension", "member_key"], "left")
            .select("dimension", "member", "member_key", "previous_key", F.coalesce("total_patients", F.lit(0)).alias("total_patients")))


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members of the fact table's star after loading the accepted rows of the extracts; see :func:`refresh_star`."""
    path = run_folder(spark, "star")
    create_star(spark, path)
    load_star(read_fact(spark, data_dir), path)
    return refresh_star(conform_fact_load(spark, data_dir).where("reject_reason IS NULL"), path)


def _members_sql(label: str) -> str:
    date = label == "archive_date"
    key = "CAST(strftime(member, '%Y%m%d') AS BIGINT)" if date else "row_number() OVER (ORDER BY member NULLS FIRST)"
    start = 0 if date else f"(SELECT count(DISTINCT {label}) + count(DISTINCT CASE WHEN {label} IS NULL THEN 1 END) FROM waitlist_fact)"
    return f"""
SELECT '{label}' AS dimension, CAST(m.member AS VARCHAR) AS member, m.member_key, m.previous_key,
       CAST(coalesce((SELECT sum(total) FROM after_load a WHERE a.{label} IS NOT DISTINCT FROM m.member), 0) AS BIGINT) AS total_patients
FROM (SELECT member, {key} AS member_key, {key} AS previous_key FROM (SELECT DISTINCT {label} AS member FROM waitlist_fact)
      UNION ALL
      SELECT member, {start} + {key}, NULL
      FROM (SELECT {label} AS member FROM accepted EXCEPT SELECT {label} FROM waitlist_fact)) m"""


REFRESH_STAR_SCHEMA_SQL = f"""
WITH accepted AS MATERIALIZED (SELECT * FROM ({CONFORM_FACT_LOAD_SQL}) WHERE reject_reason IS NULL),
after_load AS MATERIALIZED (
  SELECT {', '.join(KEYS)}, total FROM waitlist_fact WHERE archive_date NOT IN (SELECT archive_date FROM accepted)
  UNION ALL SELECT {', '.join(KEYS)}, total FROM accepted)
{' UNION ALL '.join(map(_members_sql, KEYS))}
"""
