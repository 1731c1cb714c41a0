"""Generated strings through the cleaning expressions, against plain-Python versions.

Each example is a whole list of texts evaluated in one Spark job, so many
strings are checked per job.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backlog_analytics.functions import clean_text, fix_band_labels, parse_date, parse_number
from backlog_analytics.functions.bands import BAND_FIXES
from backlog_analytics.functions.text import NA_TOKENS

FRAGMENTS = ["18", "Months", "Month", "+", "0-", "3", "- ", "12", "15", "9", "6", "nan", "NA", "-", "x", "é",
             " ", "  ", "\t", "\n", "\xa0", " ", "\x1c", "​"]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
numbers = st.one_of(texts, st.floats(allow_nan=True, allow_infinity=True).map(repr),
                    st.integers(-10**12, 10**12).map(str), st.sampled_from(["1e5", ".5", "5.", "+3", "1,000", "0x1"]))


def python_clean(text: str | None) -> str | None:
    if text is None or text in NA_TOKENS:
        return None
    out = " ".join(text.split())
    return None if out in ("", "nan") else out


def python_bands(text: str | None) -> str | None:
    out = python_clean(text)
    if out is None:
        return None
    for old, new in BAND_FIXES:
        out = out.replace(old, new)
    return out


def python_number(text: str | None) -> float | None:
    out = python_clean(text)
    if out is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", out):
        return None
    return float(out)


def evaluate(spark, values, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r.out for r in df.select("i", column.alias("out")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), texts), min_size=1, max_size=200))
def test_clean_text_and_band_repair_match_python(spark, values):
    assert evaluate(spark, values, clean_text("raw")) == [python_clean(v) for v in values]
    repaired = fix_band_labels(clean_text("raw"), normalized=True)
    assert evaluate(spark, values, repaired) == [python_bands(v) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), numbers), min_size=1, max_size=200))
def test_number_parsing_matches_python(spark, values):
    got = evaluate(spark, values, parse_number(clean_text("raw")))
    assert got == [python_number(v) for v in values]


def test_zero_width_space_is_not_whitespace(spark):
    assert evaluate(spark, ["a​b", " ​ "], clean_text("raw")) == ["a​b", "​"]
    assert evaluate(spark, [None], F.lit(None).cast("string")) == [None]


def python_date(text: str | None):
    out = python_clean(text)
    m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", out) if out is not None else None
    if m is None:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


dates = st.builds(lambda d, m, y, pad, sep: f"{d:0{pad}d}{sep}{m:0{pad}d}{sep}{y}",
                  st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100), st.sampled_from([1, 2, 3]),
                  st.sampled_from(["-", "-", "/", " - "]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), dates, texts), min_size=1, max_size=200))
def test_date_parsing_matches_python(spark, values):
    assert evaluate(spark, values, parse_date(clean_text("raw"))) == [python_date(v) for v in values]
