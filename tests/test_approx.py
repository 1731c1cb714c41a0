"""Sketch-based profiles against exact brute-force answers.

The approximate jobs have no exact reference query, so each is checked
against what it approximates: distinct counts within the sketch's error,
and quantiles within the stated rank error of the sorted values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from backlog_analytics.plans import fact_reports, ingest
from backlog_analytics.sources.tables import read_fact

DISTINCT_COLUMNS = {"distinct_case_types": "case_type", "distinct_specialties": "specialty_name",
                    "distinct_age_profiles": "age_profile", "distinct_time_bands": "time_bands",
                    "distinct_specialty_groups": "specialty_group", "distinct_years": "year"}


def within_rank_error(sorted_values: np.ndarray, value: float, q: float, eps: float) -> bool:
    """True when some position of ``value`` in the sorted data lies within eps·n of rank q·n."""
    n = len(sorted_values)
    below = np.searchsorted(sorted_values, value, side="left")
    through = np.searchsorted(sorted_values, value, side="right")
    if through == below:
        return False
    lo, hi = (q - eps) * n - 1, (q + eps) * n + 1
    return below <= hi and through >= lo


@pytest.fixture(params=["sf_dir", "odd_dir"])
def fact_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_close_to_exact(spark, fact_dir):
    got = fact_reports.approx_distinct_counts(spark, fact_dir).first().asDict()
    fact = read_fact(spark, fact_dir).toPandas()
    assert got == {name: fact[col].nunique(dropna=True) for name, col in DISTINCT_COLUMNS.items()}


def test_approx_total_quantiles_within_rank_error(spark, fact_dir):
    got = fact_reports.approx_total_quantiles(spark, fact_dir).first()
    values = np.sort(read_fact(spark, fact_dir).toPandas()["total"].dropna().to_numpy(dtype=float))
    for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
        assert within_rank_error(values, float(got[name]), q, 1 / 1000), (name, got[name])


def test_approx_specialty_medians_within_rank_error(spark, fact_dir):
    got = {r.specialty_name: (r.rows, r.approx_median)
           for r in fact_reports.approx_specialty_medians(spark, fact_dir).collect()}
    fact = read_fact(spark, fact_dir).toPandas()
    assert set(got) == set(fact["specialty_name"].dropna().unique())
    for name, part in fact.dropna(subset=["specialty_name"]).groupby("specialty_name"):
        values = np.sort(part["total"].dropna().to_numpy(dtype=float))
        rows, median = got[name]
        assert rows == len(values)
        assert within_rank_error(values, float(median), 0.5, 1 / 1000), (name, median)


def test_cleaned_missing_values_match_pandas(spark, odd_dir):
    got = {r.column_name: r.null_count for r in ingest.cleaned_missing_values(spark, odd_dir).collect()}
    cleaned = ingest.cleaned_extracts(spark, odd_dir).toPandas()
    want = {c: int(n) for c, n in cleaned.isna().sum().items() if n > 0}
    assert got == want
