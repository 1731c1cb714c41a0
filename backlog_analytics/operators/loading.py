"""Loading cleaned extracts into the snapshot fact under its table contract.

The fact allows no null date or case type, a whole-number total that fits a
32-bit integer, and bounded label lengths. Rows that break the contract are
not dropped: they come back with the first failing check as
``reject_reason`` so a job can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.operators.cleaning import CLEAN_WAITLIST_EXTRACTS_SQL
from backlog_analytics.operators.joins import broadcast_if_small
from backlog_analytics.operators.row_ids import add_row_ids
from backlog_analytics.operators.sqltext import normalize_text_sql
from backlog_analytics.sources.tables import FACT_COLUMNS

INT_MIN, INT_MAX = -2147483648, 2147483647
# Maximum characters per fact label column.
LENGTH_LIMITS = {"case_type": 50, "specialty_name": 100, "age_profile": 20, "time_bands": 30, "specialty_group": 100}
LOAD_ORDER = ["archive_date", "case_type", "specialty_name", "age_profile", "time_bands", "total", "specialty_group"]
CONFORMED_COLUMNS = FACT_COLUMNS + ["reject_reason"]


def conform_fact(cleaned: DataFrame, id_start: int = 1) -> DataFrame:
    """Apply the fact contract: one output row per input row, with ``reject_reason``.

    Checks, first failure wins: ``null_archive_date``, ``null_case_type``,
    ``bad_total`` (not a whole number in 32-bit range), ``too_long`` (a label
    over its column's limit). Accepted rows get unique ids increasing in load
    order (by snapshot, then labels and total); rejects get a null id. All
    rows are numbered in one pass with the rejects sorted last, so the
    cleaned input is computed once.
    """
    t = F.col("total").cast("double")
    whole = t.isNotNull() & (t == F.floor(t)) & (t >= INT_MIN) & (t <= INT_MAX)
    too_long = None
    for c, limit in LENGTH_LIMITS.items():
        cond = F.coalesce(F.length(c) > limit, F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    reason = (F.when(F.col("archive_date").isNull(), F.lit("null_archive_date"))
               .when(F.col("case_type").isNull(), F.lit("null_case_type"))
               .when(~whole, F.lit("bad_total"))
               .when(too_long, F.lit("too_long")))
    rows = cleaned.select(
        F.col("archive_date").cast("date").alias("archive_date"), "case_type", "specialty_name", "age_profile",
        "time_bands", F.when(whole, t.cast("long")).alias("total"), "specialty_group",
        F.year("archive_date").cast("int").alias("year"), F.month("archive_date").cast("int").alias("month"),
        reason.alias("reject_reason"))
    rejected_last = F.col("reject_reason").isNotNull().alias("_rejected")
    numbered = add_row_ids(rows.withColumn("_rejected", rejected_last), ["_rejected", *LOAD_ORDER], "id",
                           start=id_start)
    return (numbered.withColumn("id", F.when(~F.col("_rejected"), F.col("id")))
            .select(*CONFORMED_COLUMNS))


def read_clean_export(spark, path: str) -> DataFrame:
    """Read a headed CSV export of cleaned rows, binding fields by header name (not position)."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    missing = [c for c in ["archive_date", "case_type", "specialty_name", "age_profile", "time_bands", "total",
                           "specialty_group"] if c not in raw.columns]
    if missing:
        raise ValueError(f"export lacks columns {missing}")
    return raw.select(F.try_to_date("archive_date", "yyyy-MM-dd").alias("archive_date"), "case_type",
                      "specialty_name", "age_profile", "time_bands", F.col("total").try_cast("double").alias("total"),
                      "specialty_group")


def replace_snapshots(fact: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert by snapshot: each date in ``new_rows`` replaces that date's fact rows.

    Kept rows keep their ids and get origin 'kept'. The ids of new rows (from 1,
    as :func:`conform_fact` gives them) go on after the largest kept id, so a
    rerun with the same new rows gives the same rows.
    """
    dates = broadcast_if_small(new_rows.select("archive_date").distinct())
    kept = fact.join(dates, "archive_date", "left_anti").select(*FACT_COLUMNS)
    offset = F.coalesce(kept.select(F.max("id")).scalar(), F.lit(0))
    loaded = new_rows.withColumn("id", F.col("id") + offset)
    return (kept.withColumn("origin", F.lit("kept"))
                .unionByName(loaded.select(*FACT_COLUMNS).withColumn("origin", F.lit("loaded"))))


def renumber(fact: DataFrame) -> DataFrame:
    """Add ``new_id``: 1-based position in load order (labels, total, group nulls first, then old id)."""
    return add_row_ids(fact, LOAD_ORDER + ["id"], "new_id")


def remap_groups(fact: DataFrame, mapping: DataFrame, key: str = "specialty", group: str = "specialty_group") -> DataFrame:
    """Re-attach groups from the current lookup; misses 'Unmapped', a matched null group stays null.

    A key listed twice yields two rows. The lookup is broadcast after a size check.
    """
    lookup = mapping.select(F.col(key).alias("_key"), F.col(group).alias("_group"), F.lit(True).alias("_hit"))
    joined = fact.join(broadcast_if_small(lookup), fact["specialty_name"] == F.col("_key"), "left")
    return joined.select("id", "specialty_name", F.col("specialty_group").alias("old_group"),
                         F.when(F.col("_hit"), F.col("_group")).otherwise(F.lit("Unmapped")).alias("new_group"))


def reconcile(fact: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per snapshot and case type, fact total against the total recomputed from cleaned extracts."""
    keys = ["archive_date", "case_type"]
    fact_side = fact.groupBy(*keys).agg(F.sum("total").alias("fact_total"))
    extract_side = (cleaned.where(F.col("archive_date").isNotNull() & F.col("case_type").isNotNull())
                    .groupBy(*keys).agg(F.sum("total").alias("extract_total")))
    return (fact_side.join(extract_side, keys, "full")
            .select(*keys, "fact_total", "extract_total",
                    (F.col("extract_total") - F.col("fact_total")).alias("difference")))


def _conform_sql(cleaned_sql: str) -> str:
    length_check = " OR ".join(f"length({c}) > {n}" for c, n in LENGTH_LIMITS.items())
    return f"""
WITH c AS ({cleaned_sql}),
r AS (
  SELECT archive_date, case_type, specialty_name, age_profile, time_bands,
         CASE WHEN total = floor(total) AND total BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST(total AS BIGINT) END AS total,
         specialty_group, CAST(year(archive_date) AS INTEGER) AS year, CAST(month(archive_date) AS INTEGER) AS month,
         CASE WHEN archive_date IS NULL THEN 'null_archive_date'
              WHEN case_type IS NULL THEN 'null_case_type'
              WHEN NOT (total = floor(total) AND total BETWEEN {INT_MIN} AND {INT_MAX}) THEN 'bad_total'
              WHEN coalesce({length_check}, false) THEN 'too_long' END AS reject_reason
  FROM c)
SELECT CASE WHEN reject_reason IS NULL THEN row_number() OVER (
         PARTITION BY reject_reason IS NULL
         ORDER BY archive_date NULLS FIRST, case_type NULLS FIRST, specialty_name NULLS FIRST,
                  age_profile NULLS FIRST, time_bands NULLS FIRST, total NULLS FIRST, specialty_group NULLS FIRST) END
         AS id,
       archive_date, case_type, specialty_name, age_profile, time_bands, total, specialty_group, year, month,
       reject_reason
FROM r
"""


CONFORM_FACT_LOAD_SQL = _conform_sql(CLEAN_WAITLIST_EXTRACTS_SQL)
RENUMBER_FACT_ROWS_SQL = """
SELECT id, archive_date, case_type, specialty_name, age_profile, time_bands, total, specialty_group, year, month,
       row_number() OVER (ORDER BY archive_date NULLS FIRST, case_type NULLS FIRST, specialty_name NULLS FIRST,
                                   age_profile NULLS FIRST, time_bands NULLS FIRST, total NULLS FIRST,
                                   specialty_group NULLS FIRST, id) AS new_id
FROM waitlist_fact
"""
REMAP_FACT_SPECIALTY_GROUPS_SQL = f"""
WITH m AS (SELECT {normalize_text_sql('specialty')} AS specialty, {normalize_text_sql('specialty_group')} AS grp
           FROM specialty_map)
SELECT f.id, f.specialty_name, f.specialty_group AS old_group,
       CASE WHEN m.specialty IS NOT NULL THEN m.grp ELSE 'Unmapped' END AS new_group
FROM waitlist_fact f LEFT JOIN m ON f.specialty_name = m.specialty
"""
SNAPSHOT_RECONCILIATION_SQL = f"""
WITH c AS ({CLEAN_WAITLIST_EXTRACTS_SQL}),
f AS (SELECT archive_date, case_type, CAST(sum(total) AS BIGINT) AS fact_total FROM waitlist_fact
      GROUP BY archive_date, case_type),
e AS (SELECT archive_date, case_type, sum(total) AS extract_total FROM c
      WHERE archive_date IS NOT NULL AND case_type IS NOT NULL GROUP BY archive_date, case_type)
SELECT coalesce(f.archive_date, e.archive_date) AS archive_date, coalesce(f.case_type, e.case_type) AS case_type,
       fact_total, extract_total, extract_total - fact_total AS difference
FROM f FULL OUTER JOIN e ON f.archive_date = e.archive_date AND f.case_type = e.case_type
"""
