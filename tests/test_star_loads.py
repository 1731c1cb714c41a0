"""Loads into a stored star: keys never change, reloaded snapshots are replaced, and a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from backlog_analytics.plans import star_loads
from backlog_analytics.sources.tables import FACT_SCHEMA
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(star_loads.refresh_star_schema(spark, data_dir), data_dir, star_loads.REFRESH_STAR_SCHEMA_SQL) > 0


def fact(spark, *rows):
    full = [(i, dt.date(2020, m, 28), case, name, "65+", band, total, None, 2020, m)
            for i, (m, case, name, band, total) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, FACT_SCHEMA)


def stored(star):
    """Fact rows with labels for keys."""
    rows = star["fact"]
    for label, key in star_loads.KEYS.items():
        rows = rows.join(star[label].select(key, label), key)
    return sorted((r.id, r.archive_date.month, r.case_type, r.specialty_name or "", r.time_bands, r.total) for r in rows.collect())


def test_loads_keep_keys_and_other_snapshots(spark, scratch_dir):
    path = os.path.join(scratch_dir, "star")
    star_loads.create_star(spark, path)
    star_loads.load_star(fact(spark, (1, "Inpatient", "M", "0-3 Months", 5), (2, "Inpatient", "Z", "0-3 Months", 7),
                              (2, "Day Case", "M", "18+ Months", 1)), path)
    # February again: Z is gone, A and a missing name are new, and one row comes twice.
    new = fact(spark, (2, "Inpatient", "A", "0-3 Months", 2), (2, "Inpatient", None, "0-3 Months", 3), (2, "Inpatient", None, "0-3 Months", 3))
    report = {(r.dimension, r.member): r[2:] for r in star_loads.refresh_star(new, path).collect()}
    names = {member: values for (dimension, member), values in report.items() if dimension == "specialty_name"}
    assert names == {"M": (1, 1, 5), "Z": (2, 2, 0), None: (3, None, 6), "A": (4, None, 2)}
    assert report["archive_date", "2020-02-28"] == (20200228, 20200228, 8)
    assert report["time_bands", "18+ Months"][2] == 0
    once = stored(star_loads.read_star(spark, path))
    assert once == [(1, 1, "Inpatient", "M", "0-3 Months", 5), (2, 2, "Inpatient", "A", "0-3 Months", 2),
                    (3, 2, "Inpatient", "", "0-3 Months", 3), (4, 2, "Inpatient", "", "0-3 Months", 3)]

    again = {(r.dimension, r.member): r[2:] for r in star_loads.refresh_star(new, path).collect()}
    assert again == {member: (key, key, total) for member, (key, _, total) in report.items()}
    assert stored(star_loads.read_star(spark, path)) == once
    star_loads.load_star(new.limit(0), path)
    assert stored(star_loads.read_star(spark, path)) == once


def test_an_existing_star_is_not_replaced(spark, scratch_dir):
    star_loads.create_star(spark, scratch_dir + "/star")
    with pytest.raises(Exception, match="already exists"):
        star_loads.create_star(spark, scratch_dir + "/star")
