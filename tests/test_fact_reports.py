"""Fact reports against their DuckDB reference queries, at two scales and on odd data."""

from __future__ import annotations

import pytest

from backlog_analytics.operators import kpis


def test_case_insensitive_totals_merge_case_and_accent_variants(spark):
    rows = [("Orthopaedics", 5), ("Orthopaedics", 1), ("orthopaedics", 3),
            ("Pédiatrie", 2), ("PEDIATRIE", 4), ("PEDIATRIE", 1),
            ("ENT", 7), ("ent", 2),          # one row each: the tie goes to the smaller spelling
            (None, 6), (None, None)]
    f = spark.createDataFrame(rows, "specialty_name string, total bigint")
    got = {r["specialty_key"]: r.asDict() for r in kpis.specialty_totals_case_insensitive(f).collect()}
    assert got["orthopaedics"] == {"specialty_key": "orthopaedics", "specialty_name": "Orthopaedics",
                                   "spellings": 2, "row_count": 3, "total_patients": 9}
    assert got["pediatrie"]["specialty_name"] == "PEDIATRIE"
    assert (got["pediatrie"]["spellings"], got["pediatrie"]["row_count"], got["pediatrie"]["total_patients"]) == (2, 3, 7)
    assert got["ent"]["specialty_name"] == "ENT" and got["ent"]["total_patients"] == 9
    assert got[None] == {"specialty_key": None, "specialty_name": None, "spellings": 1, "row_count": 2,
                         "total_patients": 6}
