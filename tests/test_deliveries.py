"""Reviews of deliveries against plain Python over every version of every file, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from backlog_analytics.operators import deliveries
from backlog_analytics.plans import extract_reports
from tests.oracle import assert_same

HEADER = "Archive_Date,Specialty_HIPE,Specialty_Name,Case_Type,Adult_Child,Age_Profile,Time_Bands,Total"
LINE = "31-01-2020,1,Urology,Inpatient,Adult,65+,0-3 Months,5"
FILES = "path string, modified_at timestamp_ntz, content string"


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_snapshot_revisions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(extract_reports.snapshot_revisions(spark, data_dir), data_dir, deliveries.SNAPSHOT_REVISIONS_SQL) > 0


def test_first_arrival_counts(spark):
    """Made-up lines: one late, one on time and repeated late with other spacing, one early, and two without a date."""
    day = lambda n: dt.datetime(2020, 1, 31) + dt.timedelta(days=n, hours=23)
    rows = [("31-01-2020", "a", "1", day(46)), ("31-01-2020", "b", "2", day(45)), ("31-1-2020", " b", "2.0", day(300)), ("31-01-2020", "c", "4", day(-90)),
            (None, "d", "8", day(0)), ("31-02-2020", "e", "8", day(0)), ("29-02-2020", "f", "0", day(400))]
    lines = spark.createDataFrame([(*r, None) for r in rows], "archive_date string, specialty_name string, total string, received_at timestamp_ntz, case_type string")
    found = deliveries.snapshot_revisions(lines, lines).collect()
    assert {tuple(r) for r in found} == {(dt.date(2020, 1, 31), None, 6.0, 1.0, 7.0, 100 / 6), (dt.date(2020, 2, 29), None, 0.0, 0.0, 0.0, None)}


def landed(spark, *contents):
    """Made-up versions of one file, a day apart."""
    return spark.createDataFrame([("x/IN_WL 2020.csv", dt.datetime(2020, 2, n), c) for n, c in enumerate(contents, 1)], FILES)
