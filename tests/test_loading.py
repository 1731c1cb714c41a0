"""Fact loads: the contract, ids, the CSV round trip, snapshot upserts and renumbering."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from backlog_analytics.operators import loading
from backlog_analytics.operators.row_ids import add_row_ids
from backlog_analytics.plans import loading as jobs
from backlog_analytics.sources.tables import read_fact
from tests.oracle import assert_same

CASES = [
    (jobs.conform_fact_load, loading.CONFORM_FACT_LOAD_SQL),
    (jobs.renumber_fact_rows, loading.RENUMBER_FACT_ROWS_SQL),
    (jobs.remap_fact_specialty_groups, loading.REMAP_FACT_SPECIALTY_GROUPS_SQL),
    (jobs.snapshot_reconciliation, loading.SNAPSHOT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_row_ids_are_gap_free_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ids = [r.id for r in add_row_ids(df, ["k"], num_partitions=7).orderBy("k").collect()]
    assert ids == list(range(1, 5001))
    again = {(r.k, r.id) for r in add_row_ids(df.repartition(3), ["k"], num_partitions=2).collect()}
    assert again == {(k, k + 1) for k in range(5000)}


def test_row_ids_over_adaptively_coalesced_ranges(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20000).alias("k"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        numbered = add_row_ids(df, ["k"]).withColumn("p", F.spark_partition_id())
        rows = numbered.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({r.p for r in rows}) > 1
    assert sorted((r.k, r.id) for r in rows) == [(k, k + 1) for k in range(20000)]


def test_conform_rejects_in_order(spark):
    rows = [  # made-up cleaned rows, one per failing check
        (dt.date(2020, 1, 31), "Inpatient", "A", "65+", "0-3 Months", 3.0, "G"),
        (None, None, "A", "65+", "0-3 Months", 2.5, "G"),
        (dt.date(2020, 1, 31), None, "A", "65+", "0-3 Months", 1.0, "G"),
        (dt.date(2020, 1, 31), "Inpatient", "A", "65+", "0-3 Months", 2.5, "G"),
        (dt.date(2020, 1, 31), "Inpatient", "A", "65+", "0-3 Months", 3e10, "G"),
        (dt.date(2020, 1, 31), "Inpatient", "A" * 101, "65+", "0-3 Months", 1.0, "G"),
    ]
    df = spark.createDataFrame(rows, "archive_date date, case_type string, specialty_name string, "
                                     "age_profile string, time_bands string, total double, specialty_group string")
    out = {r.reject_reason: r for r in loading.conform_fact(df).collect()}
    assert set(out) == {None, "null_archive_date", "null_case_type", "bad_total", "too_long"}
    assert out[None].id == 1 and out[None].total == 3 and out[None].year == 2020
    assert out["bad_total"].total is None and out["bad_total"].id is None
    assert out["too_long"].total == 1


def test_csv_export_reload_equals_conform(spark, small_dir, scratch_dir):
    direct = jobs.conform_fact_load(spark, small_dir).drop("id")
    reloaded = jobs.load_fact_from_clean_export(spark, small_dir, os.path.join(scratch_dir, "export")).drop("id")
    assert direct.exceptAll(reloaded).count() == 0 and reloaded.exceptAll(direct).count() == 0


def test_fact_table_job_writes_partitioned_table_and_quarantine(spark, small_dir):
    conformed = jobs.conform_fact_load(spark, small_dir)
    counts = jobs.load_fact_table_job(spark, conformed, "backlog_test")
    expected = conformed.groupBy(F.col("reject_reason").isNull().alias("ok")).count().collect()
    by_ok = {r.ok: r["count"] for r in expected}
    assert counts == {"accepted": by_ok.get(True, 0), "rejected": by_ok.get(False, 0)}
    table = spark.table("backlog_test.patient_waitlist")
    assert table.select("id").distinct().count() == counts["accepted"]


def test_replace_snapshots_keeps_other_dates_and_is_idempotent(spark, small_dir, scratch_dir):
    fact = read_fact(spark, small_dir)
    result = jobs.replace_snapshots_from_extracts(spark, small_dir)
    new_dates = {r[0] for r in result.where("origin = 'loaded'").select("archive_date").distinct().collect()}
    kept = result.where("origin = 'kept'")
    assert kept.where(F.col("archive_date").isin(*new_dates)).count() == 0
    assert kept.count() == fact.where(~F.col("archive_date").isin(*new_dates)).count()
    assert result.select("id").distinct().count() == result.count()
    path = os.path.join(scratch_dir, "fact")
    fact.write.partitionBy("archive_date").parquet(path)
    conformed = jobs.conform_fact_load(spark, small_dir)
    quarantine = os.path.join(scratch_dir, "rejects")
    first = jobs.replace_snapshot_partitions_job(spark, path, conformed, quarantine, "first")
    snapshot1 = spark.read.parquet(path).collect()
    rejected = spark.read.parquet(quarantine).count()
    second = jobs.replace_snapshot_partitions_job(spark, path, conformed, quarantine, "first")
    assert first == second
    assert spark.read.parquet(quarantine).count() == rejected == conformed.where("reject_reason is not null").count()
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, snapshot1))
    assert first["rows"] == result.count()
    jobs.replace_snapshot_partitions_job(spark, path, conformed, quarantine, "second")  # the same dates, another load
    assert spark.read.parquet(quarantine).count() == 2 * rejected
