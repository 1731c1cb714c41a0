"""Extract-line audits against their DuckDB reference queries, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from backlog_analytics.functions.folding import fold_case_accents
from backlog_analytics.operators import quality
from backlog_analytics.plans import extract_reports as R
from tests.oracle import assert_same

CASES = [
    (R.late_line_report, quality.LATE_LINE_REPORT_SQL),
    (R.unrecognised_band_labels, quality.UNRECOGNISED_BAND_LABELS_SQL),
    (R.band_repair_coverage, quality.BAND_REPAIR_COVERAGE_SQL),
    (R.line_parse_failures, quality.LINE_PARSE_FAILURES_SQL),
    (R.unmapped_specialties, quality.UNMAPPED_SPECIALTIES_SQL),
    (R.specialty_label_variants, quality.SPECIALTY_LABEL_VARIANTS_SQL),
    (R.specialty_repairs_by_code, quality.SPECIALTY_REPAIRS_BY_CODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_fold_removes_case_and_accents(spark):
    df = spark.createDataFrame([("Pédiatrie",), ("PEDIATRIE",), (None,)], "s string")
    got = [r[0] for r in df.select(fold_case_accents("s")).collect()]
    assert got == ["pediatrie", "pediatrie", None]


def test_late_lines_use_the_threshold(spark):
    rows = [("f", "31-01-2020", dt.datetime(2020, 3, 16, 9, 0)),   # 45 days: on time
            ("f", "31-01-2020", dt.datetime(2020, 3, 17, 0, 0)),   # 46 days: late
            ("f", "bad", dt.datetime(2020, 3, 17, 0, 0))]
    df = spark.createDataFrame(rows, "source_file string, archive_date string, received_at timestamp_ntz")
    out = {r.archive_date: r for r in quality.late_line_report(df).collect()}
    assert (out[dt.date(2020, 1, 31)].lines, out[dt.date(2020, 1, 31)].late_lines,
            out[dt.date(2020, 1, 31)].max_lag_days) == (2, 1, 46)
    assert (out[None].lines, out[None].late_lines, out[None].max_lag_days) == (1, 0, None)


def test_band_repair_coverage_reports_each_raw_spelling(spark):
    rows = [("18 Months +",), ("18 Months +",), ("0- 3 Months",), ("18 Month +",), ("N/A",), (None,),
            (" 3-6 Months ",)]
    lines = spark.createDataFrame(rows, "time_bands string").selectExpr("'t' AS table_name", "time_bands")
    got = {r["raw_label"]: (r["repaired_label"], r["time_band_order"], r["lines"])
           for r in quality.band_repair_coverage(lines).collect()}
    assert got == {"18 Months +": ("18+ Months", 7, 2), "0- 3 Months": ("0-3 Months", 1, 1),
                   "18 Month +": ("18 Month+", None, 1), "N/A": ("Unknown", 99, 1), None: ("Unknown", 99, 1),
                   " 3-6 Months ": ("3-6 Months", 2, 1)}


def test_repairs_name_the_usual_label(spark):
    """Made-up lines: codes written in two ways, a tie, a line read twice, and a code without any label."""
    rows = [(1, "7", "Urology"), (2, "7.0", "Urology"), (3, "7", "urology"), (4, "7", "N/A"), (5, "8", "b"), (6, "8", "a"), (6, "8", "a"), (7, "9", None), (8, "x", "c")]
    lines = spark.createDataFrame([("t", "f", *r) for r in rows], "table_name string, source_file string, line_no long, specialty_hipe string, specialty_name string")
    found = {(r.line_no, r.specialty_name, r.usual_name, round(r.usual_share, 2)) for r in quality.specialty_repairs_by_code(lines).collect()}
    assert found == {(3, "urology", "Urology", 0.67), (4, None, "Urology", 0.67), (5, "b", "a", 0.5)}


def test_repairs_clean_each_line_once(spark, sf_dir, capsys):
    R.specialty_repairs_by_code(spark, sf_dir).explain()
    assert "regexp_replace" not in capsys.readouterr().out


def test_plain_fields_parse_fast(spark):
    """Made-up lines, most of them well-formed."""
    lines = spark.range(1_000_000).selectExpr(
        "'t' table_name", "'f' source_file", "id line_no", "if(id = 7, '31-02-2020', if(id = 8, ' 1-2-2020 ', '31-01-2020')) archive_date",
        "if(id = 9, '1,000', if(id = 10, 'N/A', string(id))) total", "if(id = 11, ' ', '600') specialty_hipe")
    start = time.monotonic()
    found = {(r.line_no, r.field, r.raw_value) for r in quality.line_parse_failures(lines).collect()}
    assert found == {(7, "archive_date", "31-02-2020"), (9, "total", "1,000")}
    assert time.monotonic() - start < 20
