"""Ingest-and-clean: stack both extract families into one cleaned snapshot table.

Order matters and follows the ingest job: normalise text, parse dates and
numbers, repair band labels, fill defaults, drop exact duplicates, then attach
specialty groups. Rows that differ only in dirt collapse into one and their
totals are not added.

Everything is a column expression in one projection, one aggregation for the
deduplication (partially aggregated before the shuffle, so a hot repeated row
collapses map-side) and one broadcast join with the size-checked lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.functions import (
    UNKNOWN_LABEL, band_order, calendar_features, clean_text, fix_band_labels, parse_date, parse_number)
from backlog_analytics.operators.joins import broadcast_if_small
from backlog_analytics.operators.sqltext import clean_text_sql, fix_bands_sql, parse_date_sql, parse_number_sql
from backlog_analytics.sources.mapping import LOAD_SPECIALTY_MAPPING_SQL

LINEAGE_COLUMNS = ["source_file", "line_no", "received_at"]
RAW_COLUMNS = ["archive_date", "specialty_hipe", "specialty_name", "case_type", "adult_child", "age_profile",
               "time_bands", "total"]
TEXT_COLUMNS = ["specialty_name", "case_type", "adult_child", "age_profile"]
FILL_DEFAULTS = {"adult_child": UNKNOWN_LABEL, "age_profile": UNKNOWN_LABEL, "time_bands": UNKNOWN_LABEL,
                 "specialty_name": UNKNOWN_LABEL, "total": 0.0}
UNMAPPED = "Unmapped"
CLEANED_COLUMNS = ["archive_date", "specialty_hipe", "specialty_name", "case_type", "adult_child", "age_profile",
                   "time_bands", "total", "specialty_group", "year", "month", "month_name", "year_month",
                   "time_band_order"]


def align_outpatient(lines: DataFrame) -> DataFrame:
    """Outpatient layout to the common one: ``speciality`` becomes ``specialty_name``
    and every line is an ``Outpatient`` line, replacing any case type it carried."""
    if "speciality" in lines.columns:
        lines = lines.withColumnRenamed("speciality", "specialty_name").withColumn("case_type", F.lit("Outpatient"))
    return lines


def drop_unnamed(lines: DataFrame) -> DataFrame:
    """Drop blank-header columns (``unnamed_<n>``, or Spark's ``_c<n>``)."""
    junk = [c for c in lines.columns if c.lower().startswith("unnamed") or (c.startswith("_c") and c[2:].isdigit())]
    return lines.drop(*junk)


def stack_extracts(*frames: DataFrame) -> DataFrame:
    """Align each extract family and stack them by column name; absent columns become null."""
    aligned = [drop_unnamed(align_outpatient(f)) for f in frames]
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    for c in RAW_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def normalise_extracts(stacked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Text cleaned, dates and numbers parsed, bands repaired, defaults filled.

    Lineage columns are dropped unless in ``keep``, since every remaining column
    counts towards duplicate detection. Each field's cleaned text is computed once in its own
    projection and the parsers read that column, so the regular expressions
    run once per field rather than once per reference.
    """
    out = stacked.drop(*[c for c in LINEAGE_COLUMNS if c not in keep])
    out = out.withColumns({c: clean_text(c) for c in RAW_COLUMNS if c in out.columns})
    out = out.withColumns({
        "archive_date": parse_date("archive_date"),
        "specialty_hipe": parse_number("specialty_hipe"),
        "total": parse_number("total"),
        "time_bands": fix_band_labels("time_bands", normalized=True),
    })
    return out.na.fill({c: v for c, v in FILL_DEFAULTS.items() if c in out.columns})


def deduplicate(rows: DataFrame) -> DataFrame:
    """Drop rows equal on every column (nulls compare equal)."""
    return rows.dropDuplicates()


def duplicate_audit(rows: DataFrame) -> DataFrame:
    """How many rows :func:`deduplicate` would remove and keep (nulls compare equal)."""
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.sum("_n").alias("rows_before"), F.count(F.lit(1)).alias("rows_remaining"))
            .select(F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                    (F.coalesce("rows_before", F.lit(0)) - F.col("rows_remaining")).cast("bigint")
                    .alias("duplicates_removed"),
                    F.col("rows_remaining").cast("bigint")))


def map_specialty_group(rows: DataFrame, mapping: DataFrame | None, key: str = "specialty",
                        group: str = "specialty_group") -> DataFrame:
    """Left-join groups on ``specialty_name`` = lookup key; misses become ``Unmapped``.

    A repeated lookup key multiplies rows. Without a key column every row is
    ``Unmapped``. The lookup is broadcast only after its size is checked.
    """
    if mapping is None or key not in mapping.columns:
        return rows.withColumn("specialty_group", F.lit(UNMAPPED))
    lookup = mapping.select(F.col(key).alias("_map_key"), F.col(group).alias("_map_group"))
    joined = rows.join(broadcast_if_small(lookup), rows["specialty_name"] == F.col("_map_key"), "left")
    return (joined.withColumn("specialty_group", F.coalesce("_map_group", F.lit(UNMAPPED)))
                  .drop("_map_key", "_map_group"))


def enrich(rows: DataFrame) -> DataFrame:
    """Calendar attributes and the band rank (1-7, 99 for Unknown, null otherwise)."""
    return calendar_features(rows).withColumn("time_band_order", band_order("time_bands"))


def clean_extracts(*frames: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """The whole clean: stack, normalise, fill, deduplicate, map groups, enrich."""
    rows = deduplicate(normalise_extracts(stack_extracts(*frames)).select(*RAW_COLUMNS))
    return enrich(map_specialty_group(rows, mapping)).select(*CLEANED_COLUMNS)


def missing_values(df: DataFrame) -> DataFrame:
    """Long form: one row per column with a null count above zero."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_count")
    return long.where(F.col("null_count") > 0)


def dataset_overview(df: DataFrame, date_col: str = "archive_date") -> DataFrame:
    """Shape, date range, specialty count and the sorted, comma-joined case types.

    The case-type list is built from a set of distinct labels, bounded by the
    label vocabulary rather than by the number of rows.
    """
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"),
                  F.min(date_col).alias("earliest_date"), F.max(date_col).alias("latest_date"),
                  F.count_distinct("specialty_name").alias("n_specialties"),
                  F.array_join(F.array_sort(F.collect_set("case_type")), ", ").alias("case_types"))


def _stacked_sql(more: str = "") -> str:
    """Both line tables stacked and filled, with ``more`` columns as they are (names, each with a comma after it)."""
    return f"""
WITH stacked AS (
  SELECT {more} archive_date, specialty_hipe, specialty_name, case_type, adult_child, age_profile, time_bands, total
  FROM inpatient_lines
  UNION ALL
  SELECT {more} archive_date, specialty_hipe, speciality, 'Outpatient', adult_child, age_profile, time_bands, total
  FROM outpatient_lines),
filled AS (
  SELECT {more} {parse_date_sql(clean_text_sql('archive_date'))} AS archive_date,
         {parse_number_sql(clean_text_sql('specialty_hipe'))} AS specialty_hipe,
         coalesce({clean_text_sql('specialty_name')}, 'Unknown') AS specialty_name,
         {clean_text_sql('case_type')} AS case_type,
         coalesce({clean_text_sql('adult_child')}, 'Unknown') AS adult_child,
         coalesce({clean_text_sql('age_profile')}, 'Unknown') AS age_profile,
         coalesce({fix_bands_sql(clean_text_sql('time_bands'))}, 'Unknown') AS time_bands,
         coalesce({parse_number_sql(clean_text_sql('total'))}, 0.0) AS total
  FROM stacked)"""


FILLED_EXTRACTS_SQL = _stacked_sql()
FILLED_ARRIVALS_SQL = _stacked_sql("received_at,")
CLEAN_WAITLIST_EXTRACTS_SQL = FILLED_EXTRACTS_SQL + f""",
mapping AS ({LOAD_SPECIALTY_MAPPING_SQL}),
deduped AS (SELECT DISTINCT * FROM filled)
SELECT d.archive_date, d.specialty_hipe, d.specialty_name, d.case_type, d.adult_child, d.age_profile, d.time_bands,
       d.total, coalesce(m.specialty_group, 'Unmapped') AS specialty_group,
       CAST(year(d.archive_date) AS INTEGER) AS year, CAST(month(d.archive_date) AS INTEGER) AS month,
       strftime(d.archive_date, '%b') AS month_name, strftime(d.archive_date, '%Y-%m') AS year_month,
       CAST(CASE d.time_bands WHEN '0-3 Months' THEN 1 WHEN '3-6 Months' THEN 2 WHEN '6-9 Months' THEN 3
            WHEN '9-12 Months' THEN 4 WHEN '12-15 Months' THEN 5 WHEN '15-18 Months' THEN 6
            WHEN '18+ Months' THEN 7 WHEN 'Unknown' THEN 99 END AS INTEGER) AS time_band_order
FROM deduped d LEFT JOIN mapping m ON d.specialty_name = m.specialty
"""
EXTRACT_DUPLICATE_AUDIT_SQL = FILLED_EXTRACTS_SQL + """
SELECT count(*) AS rows_before, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM filled)) AS duplicates_removed,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM filled)) AS rows_remaining
FROM filled
"""
