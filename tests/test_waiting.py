"""Progression, flow and waiting times against reference SQL, plain Python and hand-made snapshots."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from backlog_analytics.functions import KNOWN_BANDS
from backlog_analytics.operators import waiting
from backlog_analytics.plans import fact_reports
from backlog_analytics.sources.tables import read_fact
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [(fact_reports.band_progression, waiting.BAND_PROGRESSION_SQL),
                                      (fact_reports.patient_flow, waiting.PATIENT_FLOW_SQL)], ids=["progression", "flow"])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def fact(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), "Urology", "Inpatient", band, total) for d, band, total in rows],
                                 "archive_date date, specialty_name string, case_type string, time_bands string, total long")


def test_progression_of_a_small_table(spark):
    """February ends pair with the end of May. August has no partner, and 15 June is no month end."""
    rows = fact(spark, [("2020-02-29", "0-3 Months", 3), ("2020-02-29", "15-18 Months", 4), ("2020-02-29", "18+ Months", 4),
                        ("2020-02-29", "6-9 Months", 0), ("2020-02-29", "18 Month+", 9), ("2020-05-31", "3-6 Months", 2),
                        ("2020-05-31", "18+ Months", 9), ("2020-05-31", "0-3 Months", 7), ("2020-06-15", "0-3 Months", 1), ("2020-09-15", "3-6 Months", 1)])
    found = {tuple(r)[3:] for r in waiting.band_progression(rows).collect()}
    assert found == {("0-3 Months", 3, 2, 66.67), ("15+ Months", 8, 9, 112.5)}
    flow = waiting.patient_flow(rows).collect()
    assert [tuple(r)[3:] for r in flow] == [(20, 7, 9, 18, 6.0)]


def months_waited(bands, share):
    """The shortest wait that ``share`` of the patients in each band have waited at most."""
    wanted, below = share * sum(bands), 0
    for n, here in enumerate(bands):
        if below + here >= wanted:
            return None if n == 6 else float(3 * n + 3 * (wanted - below) / here)
        below += here


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_waiting_times_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    bands = defaultdict(lambda: [0] * 7)
    for r in read_fact(spark, data_dir).collect():
        if r.total > 0 and r.time_bands in KNOWN_BANDS:
            for specialty in (r.specialty_name, None):
                for case_type in (r.case_type, None):
                    bands[r.archive_date, specialty, case_type][KNOWN_BANDS.index(r.time_bands)] += r.total
    found = {tuple(r)[:3]: tuple(r)[3:] for r in fact_reports.waiting_time_quartiles(spark, data_dir).collect()}
    assert found.keys() == bands.keys() and found
    for key, counts in bands.items():
        want = (sum(counts), months_waited(counts, Fraction(1, 2)), months_waited(counts, Fraction(3, 4)))
        assert all(a == b or a is not None and b is not None and abs(a - b) < 1e-9 for a, b in zip(found[key], want)), key


def test_share_reached_at_the_end_of_a_band(spark):
    rows = fact(spark, [("2020-01-31", "0-3 Months", 1), ("2020-01-31", "0-3 Months", 1), ("2020-01-31", "9-12 Months", 1), ("2020-01-31", "18+ Months", 1)])
    assert {tuple(r)[3:] for r in waiting.waiting_time_quartiles(rows).collect()} == {(4, 3.0, 12.0)}
