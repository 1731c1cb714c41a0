"""Zip archives with equal member names, and forecasts when a new series has the latest month end."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from backlog_analytics.operators.forecast import waitlist_forecast
from backlog_analytics.operators.model import star_schema

HEADER = "Archive_Date,Specialty_HIPE,Specialty_Name,Case_Type,Adult_Child,Age_Profile,Time_Bands,Total\n"
MAPPING = "Specialty , Specialty Group,HIPE\nCardiology,Heart,1\nUrology,Kidney,2\n"


def fact(spark):
    ends = [dt.date(2020 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13)]
    rows = [(i, d, "Inpatient", "Cardiology", "65+", "0-3 Months", 5, "Heart") for i, d in enumerate(ends)]
    rows.append((99, dt.date(2021, 1, 31), "Inpatient", "Urology", "65+", "0-3 Months", 5, "Kidney"))
    return spark.createDataFrame(rows, "id long, archive_date date, case_type string, specialty_name string, age_profile string, "
                                       "time_bands string, total long, specialty_group string")


def test_forecast_starts_after_the_latest_month_end(spark):
    rows = waitlist_forecast(fact(spark)).collect()
    assert {r.specialty_name for r in rows} == {"Cardiology"}
    assert min(r.archive_date for r in rows) == dt.date(2021, 2, 28)


def test_star_schema_starts_no_job(spark):
    table = fact(spark)
    spark.sparkContext.setJobGroup("star", "star schema")
    star_schema(table)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("star")
