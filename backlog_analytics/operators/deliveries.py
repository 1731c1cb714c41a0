"""Reviews of deliveries: what a re-delivered file changes, what late lines changed, and which files are fit to load.

Files come as one row per version (path, modified_at), their lines as parsed text under those two keys. The tables of
versions are small, so what is known of a version reaches its lines by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.functions import clean_text, parse_date, parse_number
from backlog_analytics.operators import cleaning
from backlog_analytics.operators.joins import broadcast_if_small
from backlog_analytics.operators.quality import LATE_AFTER_DAYS

VERSION = ["path", "modified_at"]
NEEDED_COLUMNS = ["archive_date", "specialty_name", "case_type", "age_profile", "time_bands", "total"]
#: So many percent of a file's lines may be unreadable.
BAD_LINES_PERCENT = 2


def redelivery_changes(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that a version of a file has more or less often than the version before it.

    Each version's line counts are added to its own comparison and taken off that of the next version, so one
    aggregation finds what is left over. Line numbers don't count, nulls equal nulls, and a first version has no changes.
    """
    in_time = Window.partitionBy("path").orderBy("modified_at")
    neighbours = versions.select(*VERSION).distinct().select(*VERSION, F.lag("modified_at").over(in_time).alias("before"),
                                                             F.lead("modified_at").over(in_time).alias("after"))
    counts = lines.groupBy(*VERSION, *cleaning.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    sides = counts.join(broadcast_if_small(neighbours), VERSION).withColumn("side", F.explode(F.array(
        F.struct(F.col("before").alias("previous_modified_at"), F.col("modified_at"), F.col("n")),
        F.struct(F.col("modified_at").alias("previous_modified_at"), F.col("after").alias("modified_at"), (-F.col("n")).alias("n")))))
    return (sides.select("path", "side.*", *cleaning.RAW_COLUMNS).where("previous_modified_at is not null and modified_at is not null")
                 .groupBy("path", "previous_modified_at", "modified_at", *cleaning.RAW_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
                 .withColumn("change", F.when(F.col("n") > 0, "added").otherwise("removed"))
                 .withColumn("line_count", F.abs("n")).drop("n"))


def snapshot_revisions(*lines: DataFrame, on_time_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per snapshot and case type, the total first published and what lines that landed later added to it.

    A cleaned row is known from the first arrival of any line that cleans to it, so lines read twice or repeated later
    change nothing. It is on time up to ``on_time_days`` after its snapshot date.
    """
    stacked = cleaning.stack_extracts(*lines)
    rows = (cleaning.normalise_extracts(stacked, keep=("received_at",)).where(F.col("archive_date").isNotNull())
                    .groupBy(*cleaning.RAW_COLUMNS).agg(F.min("received_at").alias("known")))
    on_time = F.datediff(F.to_date("known"), F.col("archive_date")) <= on_time_days
    return (rows.groupBy("archive_date", "case_type")
                .agg(F.sum(F.when(on_time, F.col("total")).otherwise(0.0)).alias("first_total"),
                     F.sum(F.when(on_time, 0.0).otherwise(F.col("total"))).alias("late_total"))
                .withColumn("current_total", F.col("first_total") + F.col("late_total"))
                .withColumn("late_pct", F.try_divide(100 * F.col("late_total"), F.col("first_total"))))


def vet_deliveries(versions: DataFrame, lines: DataFrame, bad_lines_percent: float = BAD_LINES_PERCENT) -> DataFrame:
    """Judge every version of every file, and say which version of each path is in force.

    ``versions`` has missing_columns beside its keys. A version is rejected for those, for having no lines, or for more
    than ``bad_lines_percent`` lines whose date or total can't be read. The latest accepted version is current, so a bad
    re-delivery never replaces a good file.
    """
    total = clean_text("total")
    bad = parse_date(clean_text("archive_date")).isNull() | (total.isNotNull() & parse_number(total).isNull())
    counts = lines.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_lines"))
    reason = (F.when(F.col("missing_columns").isNotNull(), "missing_columns").when(F.col("lines") == 0, "no_lines")
               .when(100 * F.col("bad_lines") > bad_lines_percent * F.col("lines"), "bad_lines"))
    newest = F.max(F.when(F.col("reject_reason").isNull(), F.col("modified_at"))).over(Window.partitionBy("path"))
    return (versions.select(*VERSION, "missing_columns").join(counts, VERSION, "left").na.fill(0, ["lines", "bad_lines"])
                    .withColumn("reject_reason", reason)
                    .withColumn("is_current", F.coalesce(F.col("reject_reason").isNull() & (F.col("modified_at") == newest), F.lit(False)))
                    .select(*VERSION, "lines", "missing_columns", "bad_lines", "reject_reason", "is_current"))


SNAPSHOT_REVISIONS_SQL = cleaning.FILLED_ARRIVALS_SQL + f""",
known AS (SELECT * EXCLUDE (received_at), min(received_at) AS known FROM filled WHERE archive_date IS NOT NULL GROUP BY ALL),
sums AS (SELECT archive_date, case_type,
                coalesce(sum(total) FILTER (CAST(known AS DATE) - archive_date <= {LATE_AFTER_DAYS}), 0.0) AS first_total,
                coalesce(sum(total) FILTER (CAST(known AS DATE) - archive_date > {LATE_AFTER_DAYS}), 0.0) AS late_total
         FROM known GROUP BY archive_date, case_type)
SELECT *, first_total + late_total AS current_total, 100 * late_total / nullif(first_total, 0) AS late_pct FROM sums
"""
