"""Star schema, drill-down, cross-filter and series analytics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog_analytics.operators import clusters, model, series
from backlog_analytics.operators.forecast import choose_level
from backlog_analytics.plans import model_reports as R
from backlog_analytics.sources.tables import FACT_COLUMNS, read_fact
from tests.oracle import assert_same

CASES = [
    (R.date_dimension, model.DATE_DIMENSION_SQL),
    (R.specialty_dimension, model.SPECIALTY_DIMENSION_SQL),
    (R.drilldown_matrix, model.DRILLDOWN_MATRIX_SQL),
    (R.cross_filter_totals, model.CROSS_FILTER_TOTALS_SQL),
    (R.snapshot_gaps, series.SNAPSHOT_GAPS_SQL),
    (R.growth_streaks, series.GROWTH_STREAKS_SQL),
    (R.series_anomalies, series.SERIES_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_star_schema_joins_back_losslessly(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fact = read_fact(spark, data_dir).select(*FACT_COLUMNS)
    rebuilt = model.join_back(model.star_schema(read_fact(spark, data_dir)))
    assert fact.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(fact).count() == 0


def test_fact_rows_get_their_keys_where_they_are(spark, sf_dir, capsys):
    """A table too large to be broadcast: its rows must not be gathered by label."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        R.star_schema(spark, sf_dir).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_drilldown_levels_add_up(spark, sf_dir):
    m = R.drilldown_matrix(spark, sf_dir)
    totals = {r.level: r.t for r in m.groupBy("level").agg(F.sum("total_patients").alias("t")).collect()}
    assert len(set(totals.values())) == 1 and sorted(totals) == [0, 1, 2, 3, 4]


def test_cross_filter_dimensions_add_up(spark, sf_dir):
    out = R.cross_filter_totals(spark, sf_dir)
    sums = {r.dimension: r.t for r in out.groupBy("dimension").agg(F.sum("total_patients").alias("t")).collect()}
    assert len(sums) == 5 and len(set(sums.values())) == 1


def brute_kmeans(names, vecs, totals, k, max_iter=100):
    order = sorted(range(len(names)), key=lambda i: (-totals[i], names[i]))[:k]
    centres = vecs[order].copy()
    prev = None
    for _ in range(max_iter):
        d = ((vecs[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        for j in range(len(centres)):
            if (assign == j).any():
                centres[j] = vecs[assign == j].mean(axis=0)
        prev = assign
    d = ((vecs[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    return {n: (int(a) + 1, float(np.sqrt(d[i, a]))) for i, (n, a) in enumerate(zip(names, assign))}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_clusters_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fact = read_fact(spark, data_dir)
    rows = clusters.band_mix_vectors(fact).collect()
    names = [r.specialty_name for r in rows]
    vecs = np.array([[r[d] for d in clusters.DIMS] for r in rows])
    want = brute_kmeans(names, vecs, [r.known_total for r in rows], 4)
    got = {r.specialty_name: (r.cluster, r.distance) for r in clusters.kmeans_band_mix(fact).collect()}
    assert set(got) == set(want)
    for n in want:
        assert got[n][0] == want[n][0]
        assert abs(got[n][1] - want[n][1]) < 1e-9


def test_forecast_beats_last_value_on_held_out_months(spark, sf_dir):
    r = R.forecast_backtest_error(spark, sf_dir).first()
    assert r.points > 0 and r.model_mae <= r.naive_mae


def test_forecast_shape(spark, sf_dir):
    out = R.waitlist_forecast(spark, sf_dir)
    rows = out.collect()
    assert rows and all(r.forecast_total >= 0 for r in rows)
    per = {}
    for r in rows:
        per.setdefault((r.specialty_name, r.case_type), []).append(r.horizon)
    assert all(sorted(h) == [1, 2, 3, 4, 5, 6] for h in per.values())
    assert {r.archive_date for r in rows if r.horizon == 1} == {dt.date(2022, 1, 31)}


def test_level_choice_ignores_a_spike():
    values = np.array([10.0] * 20 + [500.0])
    assert choose_level(values) == 10.0
