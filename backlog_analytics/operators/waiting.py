"""Where the backlog clears and where it doesn't: patients three months on, flows per quarter, and how long people wait.

Totals are summed by snapshot, specialty, case type and band first, so later steps see few rows whatever the table's
size. Two snapshots are compared by handing each row to both comparisons that it belongs to, which takes no join of the
table with itself. Labels compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_analytics.functions import KNOWN_BANDS, ratio
from backlog_analytics.operators.joins import broadcast_if_small
from backlog_analytics.operators.sqltext import ratio_sql

SERIES = ["archive_date", "specialty_name", "case_type"]
BAND_MONTHS = 3
TOP_BANDS = "15+ Months"  # the last two bands together: all of them are in the last one three months later
#: The band that patients come from, for each band where they can be three months later.
LEADS_TO = dict(zip(KNOWN_BANDS[:5], KNOWN_BANDS[1:6])) | {TOP_BANDS: KNOWN_BANDS[6]}


def _band_totals(f: DataFrame) -> DataFrame:
    return f.groupBy(*SERIES, "time_bands").agg(F.sum("total").alias("total"))


def _month_end(date: Column, months: int) -> Column:
    return F.last_day(F.add_months(date, months))


def _three_months_on(totals: DataFrame) -> DataFrame:
    """Each month end's rows for it as ``archive_date`` and, marked ``later``, for the month end three months before.

    Pairs of dates of which one has no rows are left out.
    """
    ends = totals.where(F.col("archive_date") == F.last_day("archive_date"))
    date = F.struct(F.col("archive_date"), F.lit(False).alias("later"))
    before = F.struct(_month_end(F.col("archive_date"), -3).alias("archive_date"), F.lit(True).alias("later"))
    pairs = ends.select(F.explode(F.array(date, before)).alias("at")).groupBy("at.archive_date").agg(
        F.count_distinct("at.later").alias("n")).where("n = 2").select("archive_date")
    return (ends.withColumn("at", F.explode(F.array(date, before))).drop("archive_date").select("at.*", "*").drop("at")
                .join(broadcast_if_small(pairs), "archive_date", "left_semi"))


def _label(names: dict[str, str]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("time_bands"))


def band_progression(f: DataFrame) -> DataFrame:
    """Per month end, specialty, case type and band, the share of patients who still wait three months later.

    Whoever still waits has moved up one band. The last two bands count together. Rows without patients at first are
    left out, and patients who join in between may lift a share over 100%.
    """
    start = _label({b: b for b in KNOWN_BANDS[:5]} | {b: TOP_BANDS for b in KNOWN_BANDS[5:]})
    origin = _label({to: band for band, to in LEADS_TO.items()})
    rows = _three_months_on(_band_totals(f)).withColumn("from_band", F.when(F.col("later"), origin).otherwise(start))
    return (rows.where(F.col("from_band").isNotNull()).groupBy(*SERIES, "from_band")
                .agg(F.sum(F.when(F.col("later"), 0).otherwise(F.col("total"))).alias("patients_before"),
                     F.sum(F.when(F.col("later"), F.col("total")).otherwise(0)).alias("patients_after"))
                .where("patients_before > 0")
                .withColumn("pct_still_waiting", ratio("patients_after", "patients_before", factor=100)))


def patient_flow(f: DataFrame) -> DataFrame:
    """Per month end, specialty and case type, who joined and left within three months, and the months to clear the list.

    Those who joined and left again in between are not seen. ``months_to_clear`` is null unless more left than joined the
    count anew.
    """
    later, total = F.col("later"), F.col("total")
    new = later & (F.col("time_bands") == KNOWN_BANDS[0])
    sums = _three_months_on(_band_totals(f)).groupBy(*SERIES).agg(
        F.sum(F.when(later, 0).otherwise(total)).alias("opening_patients"),
        F.sum(F.when(new, total).otherwise(0)).alias("joined_patients"),
        F.sum(F.when(later, total).otherwise(0)).alias("closing_patients"))
    left = F.col("opening_patients") + F.col("joined_patients") - F.col("closing_patients")
    pace = F.when(F.col("left_patients") > 0, F.col("left_patients"))
    return (sums.withColumn("left_patients", left).withColumn("months_to_clear", ratio("closing_patients", pace, factor=3))
                .select(*SERIES, "opening_patients", "joined_patients", "left_patients", "closing_patients", "months_to_clear"))


def _reached_after(numerator: int, denominator: int) -> Column:
    """Months after which that share of the patients in band_1, band_2, ... has waited, or null in the open last band."""
    wanted = numerator * F.col("patients")  # counted in patients / denominator, which keeps shares exact
    months, before = F.lit(None).cast("double"), []
    for n in range(1, len(KNOWN_BANDS)):
        below = denominator * sum(before, F.lit(0))
        here = denominator * F.col(f"band_{n}")
        inside = F.lit(float(BAND_MONTHS * (n - 1))) + BAND_MONTHS * (wanted - below) / here
        before.append(F.col(f"band_{n}"))
        months = F.when((below < wanted) & (wanted <= below + here), inside).otherwise(months)
    return months


def waiting_time_quartiles(f: DataFrame) -> DataFrame:
    """Median and upper quartile of the months waited, per snapshot, specialty and case type and for all of either (null).

    Patients count as spread evenly within a band. Rows without patients or a known band are left out.
    """
    totals = _band_totals(f.where((F.col("total") > 0) & F.col("time_bands").isin(KNOWN_BANDS)))
    bands = [F.coalesce(F.sum(F.when(F.col("time_bands") == b, F.col("total"))), F.lit(0)).alias(f"band_{n}")
             for n, b in enumerate(KNOWN_BANDS, 1)]
    columns = [F.col(c) for c in SERIES]
    sets = [columns, columns[:2], [columns[0], columns[2]], columns[:1]]
    return (totals.groupingSets(sets, *columns).agg(F.sum("total").alias("patients"), *bands)
                  .select(*SERIES, "patients", _reached_after(1, 2).alias("median_months"),
                          _reached_after(3, 4).alias("upper_quartile_months")))


_PAIRS_SQL = """
WITH ends AS (SELECT DISTINCT archive_date AS d FROM waitlist_fact WHERE archive_date = last_day(archive_date)),
pairs AS (SELECT a.d, b.d AS later FROM ends a JOIN ends b ON b.d = last_day(a.d + INTERVAL 3 MONTH))"""
_BANDS_SQL = ", ".join(f"('{band}', '{band}', '{to}')" for band, to in LEADS_TO.items() if band != TOP_BANDS) + "".join(
    f", ('{band}', '{TOP_BANDS}', '{KNOWN_BANDS[6]}')" for band in KNOWN_BANDS[5:])
BAND_PROGRESSION_SQL = f"""{_PAIRS_SQL},
bands(band, from_band, to_band) AS (VALUES {_BANDS_SQL}),
started AS (SELECT d, later, specialty_name, case_type, from_band, to_band, CAST(sum(total) AS BIGINT) AS patients_before
            FROM waitlist_fact JOIN pairs ON archive_date = d JOIN bands ON time_bands = band GROUP BY ALL),
found AS (SELECT s.*, coalesce((SELECT CAST(sum(total) AS BIGINT) FROM waitlist_fact f WHERE f.archive_date = s.later AND f.time_bands = s.to_band
                               AND f.specialty_name = s.specialty_name AND f.case_type = s.case_type), 0) AS patients_after
          FROM started s WHERE patients_before > 0)
SELECT d AS archive_date, specialty_name, case_type, from_band, patients_before, patients_after,
       {ratio_sql('patients_after', 'patients_before', factor=100)} AS pct_still_waiting FROM found
"""
PATIENT_FLOW_SQL = f"""{_PAIRS_SQL},
opening AS (SELECT d, specialty_name, case_type, sum(total) AS n FROM waitlist_fact JOIN pairs ON archive_date = d GROUP BY ALL),
closing AS (SELECT d, specialty_name, case_type, sum(total) AS n, coalesce(sum(total) FILTER (time_bands = '{KNOWN_BANDS[0]}'), 0) AS joined
            FROM waitlist_fact JOIN pairs ON archive_date = later GROUP BY ALL),
flow AS (SELECT d AS archive_date, specialty_name, case_type, CAST(coalesce(o.n, 0) AS BIGINT) AS opening_patients,
                CAST(coalesce(joined, 0) AS BIGINT) AS joined_patients,
                CAST(coalesce(o.n, 0) + coalesce(joined, 0) - coalesce(c.n, 0) AS BIGINT) AS left_patients,
                CAST(coalesce(c.n, 0) AS BIGINT) AS closing_patients
         FROM opening o FULL JOIN closing c USING (d, specialty_name, case_type))
SELECT *, CASE WHEN left_patients > 0 THEN {ratio_sql('closing_patients', 'left_patients', factor=3)} END AS months_to_clear FROM flow
"""
