"""Hand-worked cases on a small fact with a missing year, a leap day, a zero base, a tie,
a new specialty, an unrecognised band and an outlier."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from backlog_analytics.functions import ratio
from backlog_analytics.operators import cohorts, kpis, snapshots, trends
from backlog_analytics.sources.tables import FACT_SCHEMA

ROWS = [
    ("2018-02-28", "Outpatient", "Cardiology", "16-64", "0-3 Months", 10, "Heart"),
    ("2018-02-28", "Inpatient", "Cardiology", "65+", "18+ Months", 0, "Heart"),
    ("2020-02-29", "Outpatient", "Cardiology", "16-64", "0-3 Months", 20, "Heart"),
    ("2020-02-29", "Inpatient", "Urology", "65+", "12-15 Months", 5, "Renal"),
    ("2021-02-28", "Outpatient", "Cardiology", "16-64", "0-3 Months", 30, "Heart"),
    ("2021-02-28", "Outpatient", "Dermatology", "0-15", "18+ Months", 200, "Unmapped"),
    ("2021-02-28", "Day Case", "Urology", "65+", "15-18 Months", 26, "Renal"),
    ("2021-02-28", "Inpatient", "Urology", "65+", "18 Month+", 4, "Renal"),
]


def make_fact(spark, rows):
    data = []
    for i, (d, ct, sp, age, band, total, grp) in enumerate(rows, start=1):
        day = dt.date.fromisoformat(d)
        data.append((i, day, ct, sp, age, band, total, grp, day.year, day.month))
    return spark.createDataFrame(data, FACT_SCHEMA)


@pytest.fixture(scope="module")
def fact(spark):
    return make_fact(spark, ROWS)


def test_overall_kpis(fact):
    r = kpis.overall_kpis(fact).first()
    assert (r.grand_total_patients, r.avg_per_row, r.mean_wait_list, r.min_patients, r.max_patients) == \
        (295, 36.88, 36.88, 0, 200)


def test_latest_total_and_prior_year_miss(fact):
    r = kpis.latest_total(fact).first()
    assert (r.latest_snapshot, r.latest_total_wait_list) == (dt.date(2021, 2, 28), 260)
    j = trends.latest_vs_prior_year(fact).first()
    assert (j.current_total, j.prev_year_total, j.absolute_change, j.pct_change) == (260, None, None, None)


def test_specialty_growth_orders_new_specialty_last(fact):
    rows = [(r.specialty_name, r.pct_growth) for r in trends.specialty_growth(fact).collect()]
    assert rows == [("Urology", 500.0), ("Cardiology", 50.0), ("Dermatology", None)]


def test_running_total(fact):
    assert [r.running_total for r in trends.running_total(fact).orderBy("archive_date").collect()] == [10, 35, 295]


def test_mean_and_lower_median(fact):
    got = {r.case_type: (r.avg_wait_list, r.approx_median) for r in trends.avg_and_median(fact).collect()}
    assert got == {"Outpatient": (65.0, 20), "Day Case": (26.0, 26), "Inpatient": (3.0, 4)}


def test_yoy_uses_previous_year_present(fact):
    got = {r.year: r.yoy_pct_change for r in trends.yoy_change(fact).collect()}
    assert got == {2018: None, 2020: 150.0, 2021: 940.0}


def test_case_type_yoy_zero_base(fact):
    got = {(r.case_type, r.year): r.yoy_pct_change for r in trends.case_type_yoy(fact).collect()}
    assert got[("Inpatient", 2020)] is None and got[("Inpatient", 2021)] == -20.0


def test_top_specialties_tie_broken_by_name(fact):
    got = [(r.rank, r.specialty_name, r.total_patients) for r in kpis.top_specialties_latest(fact, n=2).collect()]
    assert got == [(1, "Dermatology", 200), (2, "Cardiology", 30)]


def test_band_shares_keep_unrecognised_labels_but_known_totals_drop_them(fact):
    assert sum(r.total_patients for r in cohorts.band_share(fact).collect()) == 260
    assert sum(r.total_patients for r in cohorts.known_band_totals(fact).collect()) == 256
    odd = {r.time_bands: r.band_order for r in cohorts.band_share(fact).collect()}
    assert odd["18 Month+"] == 99 and odd["18+ Months"] == 7


def test_published_split_arithmetic(spark):
    rows = [("2021-03-31", "Outpatient", "A", "65+", "0-3 Months", 628756, "G"),
            ("2021-03-31", "Day Case", "A", "65+", "0-3 Months", 57631, "G"),
            ("2021-03-31", "Inpatient", "A", "65+", "0-3 Months", 22342, "G"),
            ("2020-03-31", "Outpatient", "A", "65+", "0-3 Months", 640441, "G")]
    fact = make_fact(spark, rows)
    j = trends.latest_vs_prior_year(fact).first()
    assert (j.current_total, j.absolute_change, j.pct_change) == (708729, 68288, 10.66)
    split = {r.case_type: r.pct_share for r in cohorts.latest_case_type_split(fact).collect()}
    assert split == {"Outpatient": 88.7, "Day Case": 8.1, "Inpatient": 3.2}


def test_exact_half_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 0)], "n long, d long")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [1.01, -1.01, None]


def test_empty_fact(spark):
    empty = make_fact(spark, [])
    assert kpis.latest_total(empty).count() == 0
    assert trends.latest_vs_prior_year(empty).count() == 0
    r = kpis.date_range(empty).first()
    assert (r.earliest_date, r.latest_date, r.date_span_days) == (None, None, None)
    assert kpis.row_count(empty).first().total_rows == 0


def test_cohort_filter_under_case_and_accent_insensitive_collation(spark):
    # Made-up labels: the same age and band typed in other cases, with accents and a trailing space.
    rows = [
        ("2021-02-28", "Outpatient", "Urology", "65+", "18+ Months", 1, "Renal"),
        ("2021-02-28", "Outpatient", "Urology", "65+", "18+ months", 2, "Renal"),
        ("2021-02-28", "Outpatient", "Urology", "65+", "18+ MÖNTHS", 3, "Renal"),
        ("2021-02-28", "Outpatient", "Urology", "65+", "18+ Months ", 4, "Renal"),
        ("2021-02-28", "Outpatient", "Urology", "16-64", "18+ Months", 5, "Renal"),
        ("2021-02-28", "Outpatient", "Urology", "65+", "0-3 months", 6, "Renal"),
        ("2021-02-28", "Outpatient", "Urology", None, "12-15 MONTHS", 7, "Renal"),
        ("2021-02-28", "Outpatient", "Urology", "65+", None, 8, "Renal"),
    ]
    fact = make_fact(spark, rows)

    def fold(text):
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    cohort = snapshots.DEFAULT_COHORT
    want = sorted(i for i, r in enumerate(rows, start=1)
                  if r[3] is not None and r[4] is not None
                  and fold(r[3]) in {fold(v) for v in cohort["age_profile"]}
                  and fold(r[4]) in {fold(v) for v in cohort["time_bands"]})
    got = snapshots.filter_cohort(fact, collation=snapshots.CASE_ACCENT_INSENSITIVE)
    assert sorted(r.id for r in got.collect()) == want == [1, 2, 3]
    assert sorted(r.id for r in snapshots.filter_cohort(fact).collect()) == [1]
    assert got.schema == fact.schema
