"""Data-quality audits over the raw extract lines, before deduplication.

These watch the landing process rather than the backlog: delivery delays,
band labels the repair rules miss, fields that fail to parse, specialty labels
the lookup does not know, and labels that differ only in case or accents.
Each aggregates first, so any join or Python helper sees one row per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.functions import (
    UNKNOWN_LABEL, band_order, clean_text, fix_band_labels, is_known_band, parse_date, parse_number)
from backlog_analytics.functions.folding import fold_case_accents
from backlog_analytics.functions.text import WHITESPACE_RUN
from backlog_analytics.operators.joins import broadcast_if_small
from backlog_analytics.operators.sqltext import (
    WS_CLASS, clean_text_sql, fix_bands_sql, normalize_text_sql, parse_date_sql, parse_number_sql)
from backlog_analytics.session import run_folder

LATE_AFTER_DAYS = 45
PARSED_FIELDS = {"archive_date": parse_date, "total": parse_number, "specialty_hipe": parse_number}


def _specialty_text(lines: DataFrame) -> str:
    return "speciality" if "speciality" in lines.columns else "specialty_name"


def stack_lines(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Stack line tables with a ``table_name`` column; the outpatient specialty column is renamed."""
    frames = []
    for name, lines in tables.items():
        spec = _specialty_text(lines)
        cols = [F.lit(name).alias("table_name")]
        for c in columns:
            cols.append(F.col(spec).alias("specialty_name") if c == "specialty_name" else F.col(c))
        frames.append(lines.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def late_line_report(lines: DataFrame, threshold_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file and snapshot: lines, late lines (landed over ``threshold_days`` after the date), max lag."""
    d = parse_date(clean_text("archive_date"))
    lag = F.datediff(F.to_date("received_at"), d)
    return (lines.select("source_file", d.alias("archive_date"), lag.cast("int").alias("_lag"))
            .groupBy("source_file", "archive_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_lag") > threshold_days).alias("late_lines"),
                 F.max("_lag").alias("max_lag_days")))


def unrecognised_band_labels(lines: DataFrame) -> DataFrame:
    """Band labels left unrecognised by the repair rules, with line counts and raw spellings."""
    label = fix_band_labels(clean_text("time_bands"), normalized=True)
    return (lines.select(label.alias("label"), F.col("time_bands").alias("raw"))
            .where(F.col("label").isNotNull() & (F.col("label") != UNKNOWN_LABEL) & ~is_known_band("label"))
            .groupBy(F.col("label").alias("time_bands"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("raw").alias("raw_spellings")))


def band_repair_coverage(lines: DataFrame) -> DataFrame:
    """Per table and raw band spelling: the label the clean gives it, that label's rank, the line count.

    Lines are counted per raw spelling first, so the repair rules run once per
    distinct spelling rather than once per line. Null and NA-token text becomes
    ``Unknown``, as the clean fills it; a null ``time_band_order`` marks a
    label the rules leave unrecognised. Review this before changing the rules.
    """
    per_raw = (lines.groupBy("table_name", F.col("time_bands").alias("raw_label"))
                    .agg(F.count(F.lit(1)).alias("lines")))
    repaired = F.coalesce(fix_band_labels(clean_text("raw_label"), normalized=True), F.lit(UNKNOWN_LABEL))
    return (per_raw.withColumn("repaired_label", repaired)
                   .select("table_name", "raw_label", "repaired_label",
                           band_order("repaired_label").alias("time_band_order"), "lines"))


def line_parse_failures(lines: DataFrame) -> DataFrame:
    """Date and number fields that hold text but do not parse, one row per line and field."""
    fields = list(PARSED_FIELDS)
    long = lines.select("table_name", "source_file", "line_no",
                        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"))
                                            for f in fields])).alias("_f")).select(
        "table_name", "source_file", "line_no", "_f.field", "_f.raw_value")
    cleaned = clean_text("raw_value")
    unparsed = lambda c: F.coalesce(*[F.when(F.col("field") == f, fn(c).isNull()) for f, fn in PARSED_FIELDS.items()])
    # Text that parses as it stands also does once cleaned, so only the rest is cleaned.
    failed = F.when(unparsed("raw_value"), cleaned.isNotNull() & unparsed(cleaned))
    return (long.where(failed).dropDuplicates(["table_name", "source_file", "line_no", "field"])
            .select("table_name", "source_file", "line_no", "field", "raw_value"))


def _specialty_labels(lines: DataFrame) -> DataFrame:
    label = F.coalesce(clean_text("specialty_name"), F.lit(UNKNOWN_LABEL))
    patients = F.coalesce(parse_number(clean_text("total")), F.lit(0.0))
    return (lines.select(label.alias("specialty_name"), patients.alias("_patients"))
            .groupBy("specialty_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("_patients").alias("patients")))


def _squash(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), WHITESPACE_RUN, ""))


def unmapped_specialties(lines: DataFrame, mapping: DataFrame, key: str = "specialty") -> DataFrame:
    """Extract labels with no exactly equal lookup key, their volume, and a likely intended key.

    ``near_key`` is a lookup key equal to the label ignoring letter case and all
    whitespace (the smallest in binary order when several qualify).
    """
    labels = _specialty_labels(lines)
    keys = mapping.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    unmatched = labels.join(broadcast_if_small(keys), labels["specialty_name"] == F.col("_key"), "left_anti")
    near = keys.groupBy(_squash("_key").alias("_squashed")).agg(F.min("_key").alias("near_key"))
    return (unmatched.join(broadcast_if_small(near), _squash("specialty_name") == F.col("_squashed"), "left")
            .select("specialty_name", "lines", "patients", "near_key"))


def specialty_repairs_by_code(lines: DataFrame) -> DataFrame:
    """Lines whose specialty label is missing or isn't the one that most lines of their specialty code carry.

    A line counts once, however often it was read. Of equally usual labels the smaller one in binary order is taken.
    ``usual_share`` is the usual label's share of the code's labelled lines, a measure of how far to trust the repair.
    """
    spark = lines.sparkSession
    folder = run_folder(spark, "labelled-lines")  # written, as the lines are needed twice and cleaning them is most of the work
    code = F.coalesce(parse_number("specialty_hipe"), parse_number(clean_text("specialty_hipe")))
    (lines.dropDuplicates(["table_name", "source_file", "line_no"])
          .select("table_name", "source_file", "line_no", code.alias("specialty_hipe"), clean_text("specialty_name").alias("specialty_name"))
          .where(F.col("specialty_hipe").isNotNull()).write.parquet(folder))
    labelled = spark.read.parquet(folder)
    counts = (labelled.where(F.col("specialty_name").isNotNull()).groupBy(F.col("specialty_hipe").alias("_code"), "specialty_name")
                      .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("specialty_name").alias("name")))
    usual = (counts.groupBy("_code").agg(best.alias("best"), F.sum("n").alias("n"))
                   .select("_code", F.col("best.name").alias("usual_name"), (-F.col("best.rank") / F.col("n")).alias("usual_share")))
    return (labelled.join(broadcast_if_small(usual), F.col("specialty_hipe") == F.col("_code"))
                    .where(~F.col("specialty_name").eqNullSafe(F.col("usual_name"))).drop("_code"))


def specialty_label_variants(lines: DataFrame) -> DataFrame:
    """Distinct labels that share a case- and accent-folded key with another distinct label."""
    labels = _specialty_labels(lines).select("specialty_name", "lines")
    folded = labels.withColumn("fold_key", fold_case_accents("specialty_name"))
    per_key = Window.partitionBy("fold_key")
    return (folded.withColumn("_variants", F.count(F.lit(1)).over(per_key))
            .where(F.col("_variants") > 1).select("fold_key", "specialty_name", "lines"))


_LINES = ("SELECT 'inpatient_lines' AS table_name, source_file, line_no, received_at, archive_date, specialty_hipe, "
          "specialty_name, time_bands, total FROM inpatient_lines UNION ALL "
          "SELECT 'outpatient_lines', source_file, line_no, received_at, archive_date, specialty_hipe, speciality, "
          "time_bands, total FROM outpatient_lines")
_SPECIALTY_LABELS = f"""
lab AS (SELECT coalesce({clean_text_sql('specialty_name')}, 'Unknown') AS specialty_name,
               coalesce({parse_number_sql(clean_text_sql('total'))}, 0.0) AS p FROM ({_LINES})),
agg AS (SELECT specialty_name, count(*) AS lines, sum(p) AS patients FROM lab GROUP BY specialty_name)"""

LATE_LINE_REPORT_SQL = f"""
WITH p AS (SELECT source_file, {parse_date_sql(clean_text_sql('archive_date'))} AS d, received_at FROM ({_LINES}))
SELECT source_file, d AS archive_date, count(*) AS lines,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - d > {LATE_AFTER_DAYS}) AS late_lines,
       CAST(max(CAST(received_at AS DATE) - d) AS INTEGER) AS max_lag_days
FROM p GROUP BY source_file, d
"""
UNRECOGNISED_BAND_LABELS_SQL = f"""
WITH p AS (SELECT {fix_bands_sql(clean_text_sql('time_bands'))} AS label, time_bands AS raw FROM ({_LINES}))
SELECT label AS time_bands, count(*) AS line_count, count(DISTINCT raw) AS raw_spellings FROM p
WHERE label IS NOT NULL AND label <> 'Unknown'
  AND label NOT IN ('0-3 Months', '3-6 Months', '6-9 Months', '9-12 Months', '12-15 Months', '15-18 Months',
                    '18+ Months')
GROUP BY label
"""
BAND_REPAIR_COVERAGE_SQL = f"""
WITH c AS (SELECT table_name, time_bands AS raw_label, count(*) AS lines FROM ({_LINES})
           GROUP BY table_name, time_bands),
r AS (SELECT table_name, raw_label, coalesce({fix_bands_sql(clean_text_sql('raw_label'))}, 'Unknown') AS repaired_label,
             lines FROM c)
SELECT table_name, raw_label, repaired_label,
       CAST(CASE repaired_label WHEN '0-3 Months' THEN 1 WHEN '3-6 Months' THEN 2 WHEN '6-9 Months' THEN 3
            WHEN '9-12 Months' THEN 4 WHEN '12-15 Months' THEN 5 WHEN '15-18 Months' THEN 6
            WHEN '18+ Months' THEN 7 WHEN 'Unknown' THEN 99 END AS INTEGER) AS time_band_order,
       lines
FROM r
"""
LINE_PARSE_FAILURES_SQL = f"""
WITH l AS ({_LINES}),
u AS (SELECT table_name, source_file, line_no, 'archive_date' AS field, archive_date AS raw_value FROM l
      UNION ALL SELECT table_name, source_file, line_no, 'total', total FROM l
      UNION ALL SELECT table_name, source_file, line_no, 'specialty_hipe', specialty_hipe FROM l),
c AS (SELECT *, {clean_text_sql('raw_value')} AS cv FROM u)
SELECT DISTINCT table_name, source_file, line_no, field, raw_value FROM c
WHERE cv IS NOT NULL AND cv <> ''
  AND (CASE WHEN field = 'archive_date' THEN {parse_date_sql('cv')} IS NULL ELSE {parse_number_sql('cv')} IS NULL END)
"""
UNMAPPED_SPECIALTIES_SQL = f"""
WITH {_SPECIALTY_LABELS},
keys AS (SELECT DISTINCT k FROM (SELECT {normalize_text_sql('specialty')} AS k FROM specialty_map) WHERE k IS NOT NULL)
SELECT a.specialty_name, a.lines, a.patients,
       (SELECT min(k) FROM keys
        WHERE lower(regexp_replace(k, '{WS_CLASS}+', '', 'g'))
              = lower(regexp_replace(a.specialty_name, '{WS_CLASS}+', '', 'g'))) AS near_key
FROM agg a WHERE a.specialty_name NOT IN (SELECT k FROM keys)
"""
SPECIALTY_LABEL_VARIANTS_SQL = f"""
WITH {_SPECIALTY_LABELS},
f AS (SELECT strip_accents(lower(specialty_name)) AS fold_key, specialty_name, lines FROM agg)
SELECT fold_key, specialty_name, lines FROM f
WHERE fold_key IN (SELECT fold_key FROM f GROUP BY fold_key HAVING count(*) > 1)
"""
SPECIALTY_REPAIRS_BY_CODE_SQL = f"""
WITH l AS (SELECT DISTINCT table_name, source_file, line_no, {parse_number_sql(clean_text_sql('specialty_hipe'))} AS specialty_hipe,
                  {clean_text_sql('specialty_name')} AS specialty_name FROM ({_LINES})),
c AS (SELECT specialty_hipe, specialty_name AS usual_name, count(*) AS n FROM l WHERE specialty_name IS NOT NULL GROUP BY ALL),
u AS (SELECT *, n / sum(n) OVER (PARTITION BY specialty_hipe) AS usual_share FROM c
      QUALIFY row_number() OVER (PARTITION BY specialty_hipe ORDER BY n DESC, usual_name) = 1)
SELECT table_name, source_file, line_no, l.specialty_hipe, specialty_name, usual_name, usual_share
FROM l JOIN u USING (specialty_hipe) WHERE specialty_name IS DISTINCT FROM usual_name
"""
