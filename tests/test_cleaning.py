"""The clean job against its DuckDB reference, and hand-built dirty extracts."""

from __future__ import annotations

import datetime as dt

import pytest

from backlog_analytics.operators import cleaning
from backlog_analytics.plans import ingest
from backlog_analytics.sources import mapping as mapping_source
from tests.oracle import assert_same

CASES = [
    (ingest.clean_waitlist_extracts, cleaning.CLEAN_WAITLIST_EXTRACTS_SQL),
    (ingest.extract_duplicate_audit, cleaning.EXTRACT_DUPLICATE_AUDIT_SQL),
    (ingest.load_specialty_mapping, mapping_source.LOAD_SPECIALTY_MAPPING_SQL),
    (ingest.mapping_key_conflicts, mapping_source.MAPPING_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


INPATIENT = [
    # made-up extract lines for the test: spaces, a repeated line with dirt, bad values
    ("f1", 2, "31-03-2020", "100", "Cardiology", "Inpatient", "Adult", "65+", "18+ Months", "10"),
    ("f1", 3, "31-03-2020", "100", " Cardiology ", "Inpatient", "Adult", " 65+", "18 Months +", "10.0"),
    ("f1", 4, "31-03-2020", "200", "General  Surgery", "Day Case", "Adult", "16-64", " 0- 3 Months", "1,234"),
    ("f1", 5, "31-02-2020", "x", "NA", None, None, None, None, "7"),
]
OUTPATIENT = [
    ("f2", 2, "31-3-2021", "Cardiology", "100", "Adult", "65+", "9- 12 Months", "30"),
    ("f2", 3, "31-03-2021", "Dermatology", "300", " ", "0-15", "18 Month +", "5"),
]
IN_COLS = ["source_file", "line_no", "archive_date", "specialty_hipe", "specialty_name", "case_type",
           "adult_child", "age_profile", "time_bands", "total"]
OUT_COLS = ["source_file", "line_no", "archive_date", "speciality", "specialty_hipe", "adult_child",
            "age_profile", "time_bands", "total"]


def test_dirty_extracts_clean_to_expected_rows(spark):
    inpatient = spark.createDataFrame(INPATIENT, IN_COLS)
    outpatient = spark.createDataFrame(OUTPATIENT, OUT_COLS)
    mapping = mapping_source.load_specialty_mapping(spark.createDataFrame(
        [("Cardiology", "Heart", "1"), (" General Surgery", "General", "2")],
        ["specialty", "specialty_group", "hipe_code"]))
    out = cleaning.clean_extracts(inpatient, outpatient, mapping=mapping)
    assert out.columns == cleaning.CLEANED_COLUMNS
    rows = {(r.archive_date, r.specialty_name, r.time_bands): r for r in out.collect()}
    assert len(rows) == 5
    card = rows[(dt.date(2020, 3, 31), "Cardiology", "18+ Months")]
    assert (card.total, card.specialty_group, card.time_band_order) == (10.0, "Heart", 7)
    surg = rows[(dt.date(2020, 3, 31), "General Surgery", "0-3 Months")]
    assert (surg.total, surg.specialty_group, surg.time_band_order) == (0.0, "General", 1)
    bad = rows[(None, "Unknown", "Unknown")]
    assert (bad.specialty_hipe, bad.case_type, bad.total, bad.specialty_group, bad.time_band_order) == \
        (None, None, 7.0, "Unmapped", 99)
    derm = rows[(dt.date(2021, 3, 31), "Dermatology", "18 Month+")]
    assert (derm.case_type, derm.adult_child, derm.time_band_order) == ("Outpatient", "Unknown", None)
    card21 = rows[(dt.date(2021, 3, 31), "Cardiology", "9-12 Months")]
    assert (card21.month_name, card21.year_month, card21.year, card21.month) == ("Mar", "2021-03", 2021, 3)


def test_repeated_lookup_key_multiplies_rows(spark):
    inpatient = spark.createDataFrame(INPATIENT, IN_COLS)
    outpatient = spark.createDataFrame(OUTPATIENT, OUT_COLS)
    mapping = spark.createDataFrame([("Cardiology", "Heart"), ("Cardiology", "Cardiac")],
                                    ["specialty", "specialty_group"])
    assert cleaning.clean_extracts(inpatient, outpatient, mapping=mapping).count() == 7


def test_lookup_without_group_column_fails(spark):
    with pytest.raises(ValueError):
        mapping_source.load_specialty_mapping(spark.createDataFrame([("a",)], ["specialty"]))


def test_lookup_without_key_maps_everything_unmapped(spark):
    inpatient = spark.createDataFrame(INPATIENT, IN_COLS)
    mapping = spark.createDataFrame([("Heart",)], ["specialty_group"])
    groups = {r[0] for r in cleaning.clean_extracts(inpatient, mapping=mapping).select("specialty_group").collect()}
    assert groups == {"Unmapped"}


def test_duplicate_audit_counts_null_rows_as_equal(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), ("x", None)], "k string, v string")
    r = cleaning.duplicate_audit(rows).first()
    assert (r.rows_before, r.duplicates_removed, r.rows_remaining) == (3, 1, 2)


def test_missing_values_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, "b")], "a int, b string")
    assert [tuple(r) for r in cleaning.missing_values(df).collect()] == [("b", 1)]


def test_dataset_overview_sorts_case_types(spark):
    df = spark.createDataFrame([("Outpatient", "A", dt.date(2020, 1, 31)), ("Day Case", "B", None),
                                (None, "A", dt.date(2021, 1, 31))],
                               "case_type string, specialty_name string, archive_date date")
    r = cleaning.dataset_overview(df).first()
    assert (r.n_rows, r.n_columns, r.n_specialties, r.case_types) == (3, 3, 2, "Day Case, Outpatient")
    assert (r.earliest_date, r.latest_date) == (dt.date(2020, 1, 31), dt.date(2021, 1, 31))
